-- Per order month: orders by status, delivered revenue and distinct buyers.
WITH stg_orders AS (
    SELECT order_id, customer_id, status, total AS order_total, created_at AS order_date,
           CAST(date_trunc('month', created_at) AS TIMESTAMP) AS order_month,
           coalesce(status = 'entregue', false) AS is_completed
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT order_month, count(*) AS orders,
       count(*) FILTER (WHERE is_completed) AS completed_orders,
       count(*) FILTER (WHERE status = 'cancelado') AS cancelled_orders,
       count(*) FILTER (WHERE status = 'devolvido') AS returned_orders,
       CAST(sum(CASE WHEN is_completed THEN CAST(order_total AS DECIMAL(18,2)) END) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id) AS buyers
FROM stg_orders GROUP BY order_month
