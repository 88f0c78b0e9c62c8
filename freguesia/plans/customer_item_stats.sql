-- Per customer: units and distinct products over lines matched to staged orders.
WITH stg_orders AS (
    SELECT order_id, customer_id, status, total AS order_total, created_at AS order_date,
           CAST(date_trunc('month', created_at) AS TIMESTAMP) AS order_month,
           coalesce(status = 'entregue', false) AS is_completed
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
stg_order_items AS (
    SELECT item_id, order_id, product_id, quantidade AS quantity, preco_unit AS unit_price, subtotal
    FROM raw_order_items
    WHERE item_id IS NOT NULL AND order_id IS NOT NULL
)
SELECT o.customer_id, CAST(sum(i.quantity) AS BIGINT) AS total_items, count(DISTINCT i.product_id) AS unique_products
FROM stg_orders o JOIN stg_order_items i ON o.order_id = i.order_id
GROUP BY o.customer_id
