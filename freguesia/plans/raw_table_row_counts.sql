-- Row count of each raw table.
SELECT 'raw_customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, count(*) AS row_count FROM raw_products
UNION ALL
SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, count(*) AS row_count FROM raw_order_items
