-- Final enriched line sink: every staged line with its product's smallest category.
WITH stg_order_items AS (
    SELECT item_id, order_id, product_id, quantidade AS quantity, preco_unit AS unit_price, subtotal
    FROM raw_order_items
    WHERE item_id IS NOT NULL AND order_id IS NOT NULL
),
categories AS (
    SELECT product_id, min(categoria) AS categoria FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT i.item_id, i.order_id, i.product_id, i.quantity, i.subtotal, c.categoria
FROM stg_order_items i LEFT JOIN categories c ON i.product_id = c.product_id
