WITH placed AS (
    SELECT customer_id, order_id, min(created_at) AS placed_at
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT customer_id, placed_at, lag(placed_at) OVER (PARTITION BY customer_id ORDER BY placed_at) AS previous_at
    FROM placed
)
SELECT customer_id, count(*) AS orders,
       date_diff('microsecond', min(placed_at), max(placed_at)) / 1e6 / 86400 / nullif(count(*) - 1, 0) AS mean_gap_days,
       max(date_diff('microsecond', previous_at, placed_at)) / 1e6 / 86400 AS longest_gap_days
FROM gaps
GROUP BY customer_id
