-- Final daily order counts and delivered revenue of the order stream.
WITH stg_orders AS (
    SELECT order_id, customer_id, status, total AS order_total, created_at AS order_date,
           CAST(date_trunc('month', created_at) AS TIMESTAMP) AS order_month,
           coalesce(status = 'entregue', false) AS is_completed
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT CAST(date_trunc('day', order_date) AS TIMESTAMP) AS day_start, count(*) AS orders,
       count(*) FILTER (WHERE is_completed) AS completed_orders,
       CAST(sum(CASE WHEN is_completed THEN CAST(order_total AS DECIMAL(18,2)) END) AS DOUBLE) AS revenue
FROM stg_orders WHERE order_date IS NOT NULL GROUP BY 1
