-- Raw orders older than 30 days before 2025-01-01, and the first and last order time.
SELECT count(*) FILTER (WHERE created_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY) AS stale_orders,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM raw_orders
