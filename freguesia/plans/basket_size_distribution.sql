-- Distinct staged orders per number of staged lines (0 included).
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
SELECT lines_per_order, count(*) AS orders FROM (
    SELECT o.order_id, CAST(coalesce(l.n, 0) AS BIGINT) AS lines_per_order
    FROM (SELECT DISTINCT order_id FROM stg_orders) o
    LEFT JOIN (SELECT order_id, count(*) AS n FROM stg_order_items GROUP BY order_id) l ON o.order_id = l.order_id
) GROUP BY lines_per_order
