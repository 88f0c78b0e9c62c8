-- Customers whose latest raw order is before 90 days ahead of 2025-01-01.
SELECT count(*) FILTER (WHERE latest < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY) AS inactive_customers
FROM (SELECT customer_id, max(created_at) AS latest FROM raw_orders
      WHERE customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY customer_id)
