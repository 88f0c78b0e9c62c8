-- RFM mart at 2025-01-01: quintiles ascending, NULLs last, ties by customer id.
WITH stg_orders AS (
    SELECT order_id, customer_id, status, total AS order_total, created_at AS order_date,
           CAST(date_trunc('month', created_at) AS TIMESTAMP) AS order_month,
           coalesce(status = 'entregue', false) AS is_completed
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
mart_rfm_base AS (
    SELECT customer_id, max(order_date) AS last_order_date, count(*) AS frequency,
           CAST(sum(CAST(order_total AS DECIMAL(18,2))) AS DOUBLE) AS monetary
    FROM stg_orders
    WHERE is_completed
    GROUP BY customer_id
),
mart_rfm_scored AS (
    SELECT customer_id, last_order_date, frequency, monetary,
           CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(last_order_date)) / 86400000000.0) AS BIGINT) AS recency_days,
           CAST(ntile(5) OVER (ORDER BY CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(last_order_date)) / 86400000000.0) AS BIGINT) ASC NULLS LAST, customer_id) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS LAST, customer_id) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS LAST, customer_id) AS INTEGER) AS m_score
    FROM mart_rfm_base
),
mart_rfm AS (
    SELECT customer_id, last_order_date, frequency, monetary, recency_days, r_score, f_score, m_score,
           r_score + f_score + m_score AS rfm_total,
           CASE
           WHEN r_score >= 4 AND f_score >= 4 THEN 'Campiao'
           WHEN r_score >= 3 AND f_score >= 3 THEN 'Cliente Fiel'
           WHEN r_score >= 4 AND f_score <= 2 THEN 'Cliente Recente'
           WHEN r_score <= 2 AND f_score >= 3 THEN 'Em Risco'
           WHEN r_score <= 2 AND f_score <= 2 THEN 'Perdido'
           ELSE 'Potencial'
       END AS segment
    FROM mart_rfm_scored
)
SELECT * FROM mart_rfm
