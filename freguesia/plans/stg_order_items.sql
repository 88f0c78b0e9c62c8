-- Staged order lines: rows with an item id and an order id, renamed.
WITH stg_order_items AS (
    SELECT item_id, order_id, product_id, quantidade AS quantity, preco_unit AS unit_price, subtotal
    FROM raw_order_items
    WHERE item_id IS NOT NULL AND order_id IS NOT NULL
)
SELECT * FROM stg_order_items
