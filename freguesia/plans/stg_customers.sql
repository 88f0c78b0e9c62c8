-- Staged customers: rows with an id and an email, renamed.
WITH stg_customers AS (
    SELECT customer_id, nome AS customer_name, email, cidade AS city, estado AS state,
           CAST(signup_date AS TIMESTAMP) AS signup_date, is_active
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND email IS NOT NULL
)
SELECT * FROM stg_customers
