-- Units, revenue, lines and orders per category over lines of delivered orders.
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
),
categories AS (
    SELECT product_id, min(categoria) AS categoria FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT c.categoria, count(*) AS lines, CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(CAST(i.subtotal AS DECIMAL(18,2))) AS DOUBLE) AS revenue, count(DISTINCT i.order_id) AS orders
FROM stg_order_items i
LEFT JOIN categories c ON i.product_id = c.product_id
WHERE i.order_id IN (SELECT order_id FROM stg_orders WHERE is_completed)
GROUP BY c.categoria
