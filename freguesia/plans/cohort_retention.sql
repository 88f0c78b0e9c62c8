WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', created_at)::TIMESTAMP AS order_month
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND created_at IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month FROM months GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since, cohort_size,
       count(*) AS active_customers, 100.0::DOUBLE * count(*) / cohort_size AS retention_pct
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size
