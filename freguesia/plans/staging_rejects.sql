-- Raw rows dropped by staging, counted per table and first failing rule.
SELECT table_name, reason, count(*) AS rows FROM (
    SELECT 'raw_customers' AS table_name,
           CASE WHEN customer_id IS NULL THEN 'null_customer_id' WHEN email IS NULL THEN 'null_email' END AS reason
    FROM raw_customers
    UNION ALL
    SELECT 'raw_orders',
           CASE WHEN order_id IS NULL THEN 'null_order_id' WHEN customer_id IS NULL THEN 'null_customer_id' END
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items',
           CASE WHEN item_id IS NULL THEN 'null_item_id' WHEN order_id IS NULL THEN 'null_order_id' END
    FROM raw_order_items
) WHERE reason IS NOT NULL
GROUP BY table_name, reason
