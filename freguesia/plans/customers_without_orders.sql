-- Staged customer ids with no staged order.
WITH stg_customers AS (
    SELECT customer_id, nome AS customer_name, email, cidade AS city, estado AS state,
           CAST(signup_date AS TIMESTAMP) AS signup_date, is_active
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND email IS NOT NULL
),
stg_orders AS (
    SELECT order_id, customer_id, status, total AS order_total, created_at AS order_date,
           CAST(date_trunc('month', created_at) AS TIMESTAMP) AS order_month,
           coalesce(status = 'entregue', false) AS is_completed
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT DISTINCT customer_id FROM stg_customers c
WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.customer_id = c.customer_id)
