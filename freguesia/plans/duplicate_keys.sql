-- Key values held by more than one row, per raw table.
SELECT 'raw_customers' AS table_name, customer_id AS key_value, count(*) AS copies FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_products', product_id, count(*) FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_orders', order_id, count(*) FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_order_items', item_id, count(*) FROM raw_order_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
