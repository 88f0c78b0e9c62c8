-- Per customer over staged orders of every status at 2025-01-01.
WITH stg_orders AS (
    SELECT order_id, customer_id, status, total AS order_total, created_at AS order_date,
           CAST(date_trunc('month', created_at) AS TIMESTAMP) AS order_month,
           coalesce(status = 'entregue', false) AS is_completed
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
order_stats AS (
    SELECT customer_id, count(*) AS total_orders,
           CAST(sum(CAST(order_total AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
           CASE WHEN count(order_total) > 0 THEN CAST(sum(CAST(order_total AS DECIMAL(18,2))) AS DOUBLE) / count(order_total) END AS avg_order_value,
           CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(max(order_date))) / 86400000000.0) AS BIGINT) AS days_since_last_order,
           count(*) FILTER (WHERE status = 'cancelado') AS cancelled_orders,
           count(*) FILTER (WHERE status = 'devolvido') AS returned_orders,
           count(*) FILTER (WHERE is_completed) AS completed_orders
    FROM stg_orders
    GROUP BY customer_id
)
SELECT * FROM order_stats
