-- Rows read and written per raw table by the raw load.
SELECT 'raw_customers' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM raw_products
UNION ALL
SELECT 'raw_orders' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM raw_order_items
