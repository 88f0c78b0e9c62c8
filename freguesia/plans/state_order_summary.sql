-- Customers, orders and delivered revenue per trimmed, upper-cased state.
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
SELECT CASE WHEN upper(regexp_replace(c.state, '^\s+|\s+$', '', 'g')) <> '' THEN upper(regexp_replace(c.state, '^\s+|\s+$', '', 'g')) END AS state_key,
       count(DISTINCT c.customer_id) AS customers,
       count(o.order_id) AS orders,
       CAST(sum(CASE WHEN o.is_completed THEN CAST(o.order_total AS DECIMAL(18,2)) END) AS DOUBLE) AS revenue
FROM stg_customers c LEFT JOIN stg_orders o ON c.customer_id = o.customer_id
GROUP BY 1
