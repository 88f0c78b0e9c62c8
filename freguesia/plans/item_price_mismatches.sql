-- Per listed product: considered lines and lines at none of its catalogue prices.
WITH prices AS (
    SELECT DISTINCT product_id, CAST(preco AS DECIMAL(18,2)) AS price FROM raw_products
    WHERE product_id IS NOT NULL AND preco IS NOT NULL
)
SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE NOT matched) AS off_price_lines
FROM (
    SELECT i.product_id,
           EXISTS (SELECT 1 FROM prices p WHERE p.product_id = i.product_id AND p.price = CAST(i.preco_unit AS DECIMAL(18,2))) AS matched
    FROM raw_order_items i
    WHERE i.product_id IS NOT NULL AND i.preco_unit IS NOT NULL
      AND i.product_id IN (SELECT product_id FROM prices)
) GROUP BY product_id HAVING count(*) FILTER (WHERE NOT matched) > 0
