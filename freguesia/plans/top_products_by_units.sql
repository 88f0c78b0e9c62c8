-- The ten products with the most units over staged lines, ties by product id.
WITH stg_order_items AS (
    SELECT item_id, order_id, product_id, quantidade AS quantity, preco_unit AS unit_price, subtotal
    FROM raw_order_items
    WHERE item_id IS NOT NULL AND order_id IS NOT NULL
),
per_product AS (
    SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS lines
    FROM stg_order_items WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank, product_id, units, lines
FROM per_product ORDER BY units DESC, product_id LIMIT 10
