-- Per order: staged lines and the sum of price times quantity rounded to cents per line.
WITH stg_order_items AS (
    SELECT item_id, order_id, product_id, quantidade AS quantity, preco_unit AS unit_price, subtotal
    FROM raw_order_items
    WHERE item_id IS NOT NULL AND order_id IS NOT NULL
)
SELECT order_id, count(*) AS lines,
       CAST(sum(round(CAST(unit_price AS DECIMAL(24,8)) * quantity, 2)) AS DOUBLE) AS computed_total
FROM stg_order_items GROUP BY order_id
