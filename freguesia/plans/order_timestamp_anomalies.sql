-- Raw orders without a time or with a time after 2025-01-01.
SELECT order_id, customer_id, created_at,
       CASE WHEN created_at IS NULL THEN 'missing' ELSE 'future' END AS problem
FROM raw_orders WHERE created_at IS NULL OR created_at > TIMESTAMP '2025-01-01 00:00:00'
