-- Lines and units per product id missing from the catalogue.
SELECT product_id, count(*) AS lines, CAST(sum(quantidade) AS BIGINT) AS units
FROM raw_order_items i
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id)
GROUP BY product_id
