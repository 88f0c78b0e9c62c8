-- Rows repeated in every column, per raw table.
SELECT 'raw_customers' AS table_name, count(*) FILTER (WHERE n > 1) AS repeated_rows, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_copies
FROM (SELECT count(*) AS n FROM raw_customers GROUP BY customer_id, nome, email, cidade, estado, signup_date, is_active)
UNION ALL
SELECT 'raw_products' AS table_name, count(*) FILTER (WHERE n > 1) AS repeated_rows, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_copies
FROM (SELECT count(*) AS n FROM raw_products GROUP BY product_id, nome, categoria, preco)
UNION ALL
SELECT 'raw_orders' AS table_name, count(*) FILTER (WHERE n > 1) AS repeated_rows, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_copies
FROM (SELECT count(*) AS n FROM raw_orders GROUP BY order_id, customer_id, status, total, created_at)
UNION ALL
SELECT 'raw_order_items' AS table_name, count(*) FILTER (WHERE n > 1) AS repeated_rows, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_copies
FROM (SELECT count(*) AS n FROM raw_order_items GROUP BY item_id, order_id, product_id, quantidade, preco_unit, subtotal)
