-- Failing row counts per data-quality check and raw table.
SELECT 'null_key' AS check_name, 'raw_customers' AS table_name, count(*) AS failing_rows FROM raw_customers WHERE customer_id IS NULL
UNION ALL
SELECT 'repeated_key' AS check_name, 'raw_customers' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failing_rows FROM (SELECT count(*) AS n FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'null_key' AS check_name, 'raw_products' AS table_name, count(*) AS failing_rows FROM raw_products WHERE product_id IS NULL
UNION ALL
SELECT 'repeated_key' AS check_name, 'raw_products' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failing_rows FROM (SELECT count(*) AS n FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
UNION ALL
SELECT 'null_key' AS check_name, 'raw_orders' AS table_name, count(*) AS failing_rows FROM raw_orders WHERE order_id IS NULL
UNION ALL
SELECT 'repeated_key' AS check_name, 'raw_orders' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failing_rows FROM (SELECT count(*) AS n FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'null_key' AS check_name, 'raw_order_items' AS table_name, count(*) AS failing_rows FROM raw_order_items WHERE item_id IS NULL
UNION ALL
SELECT 'repeated_key' AS check_name, 'raw_order_items' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failing_rows FROM (SELECT count(*) AS n FROM raw_order_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1)
UNION ALL
SELECT 'orphan_reference', 'raw_orders', count(*) FROM raw_orders o WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'orphan_reference', 'raw_order_items', count(*) FROM raw_order_items i WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'unknown_product', 'raw_order_items', count(*) FROM raw_order_items i WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id)
UNION ALL
SELECT 'bad_amount', 'raw_orders', count(*) FROM raw_orders WHERE total IS NULL OR total <= 0
UNION ALL
SELECT 'bad_amount', 'raw_order_items', count(*) FROM raw_order_items WHERE subtotal IS NULL OR subtotal <= 0
