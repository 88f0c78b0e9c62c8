-- Per customer over delivered orders at 2025-01-01: latest time, rows, cent sum, days since.
WITH stg_orders AS (
    SELECT order_id, customer_id, status, total AS order_total, created_at AS order_date,
           CAST(date_trunc('month', created_at) AS TIMESTAMP) AS order_month,
           coalesce(status = 'entregue', false) AS is_completed
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
base AS (
    SELECT customer_id, max(order_date) AS last_order_date, count(*) AS frequency,
           CAST(sum(CAST(order_total AS DECIMAL(18,2))) AS DOUBLE) AS monetary
    FROM stg_orders WHERE is_completed GROUP BY customer_id
)
SELECT customer_id, last_order_date, frequency, monetary, CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(last_order_date)) / 86400000000.0) AS BIGINT) AS recency_days FROM base
