-- Missing and non-positive money values per price and total column.
SELECT 'raw_products' AS table_name, 'preco' AS column_name, count(*) FILTER (WHERE preco IS NULL) AS null_values, count(*) FILTER (WHERE preco <= 0) AS nonpositive_values, count(*) FILTER (WHERE preco IS NULL) + count(*) FILTER (WHERE preco <= 0) AS violations FROM raw_products
UNION ALL
SELECT 'raw_orders' AS table_name, 'total' AS column_name, count(*) FILTER (WHERE total IS NULL) AS null_values, count(*) FILTER (WHERE total <= 0) AS nonpositive_values, count(*) FILTER (WHERE total IS NULL) + count(*) FILTER (WHERE total <= 0) AS violations FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, 'preco_unit' AS column_name, count(*) FILTER (WHERE preco_unit IS NULL) AS null_values, count(*) FILTER (WHERE preco_unit <= 0) AS nonpositive_values, count(*) FILTER (WHERE preco_unit IS NULL) + count(*) FILTER (WHERE preco_unit <= 0) AS violations FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'subtotal' AS column_name, count(*) FILTER (WHERE subtotal IS NULL) AS null_values, count(*) FILTER (WHERE subtotal <= 0) AS nonpositive_values, count(*) FILTER (WHERE subtotal IS NULL) + count(*) FILTER (WHERE subtotal <= 0) AS violations FROM raw_order_items
