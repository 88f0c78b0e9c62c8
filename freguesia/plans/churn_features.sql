-- Ten churn features and the 30-day churn label per staged customer row at 2025-01-01.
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
),
stg_order_items AS (
    SELECT item_id, order_id, product_id, quantidade AS quantity, preco_unit AS unit_price, subtotal
    FROM raw_order_items
    WHERE item_id IS NOT NULL AND order_id IS NOT NULL
),
order_stats AS (
    SELECT customer_id, count(*) AS total_orders,
           CAST(sum(CAST(order_total AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
           CASE WHEN count(order_total) > 0 THEN CAST(sum(CAST(order_total AS DECIMAL(18,2))) AS DOUBLE) / count(order_total) END AS avg_order_value,
           CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(max(order_date))) / 86400000000.0) AS BIGINT) AS days_since_last_order,
           count(*) FILTER (WHERE status = 'cancelado') AS cancelled_orders,
           count(*) FILTER (WHERE status = 'devolvido') AS returned_orders,
           count(*) FILTER (WHERE is_completed) AS completed_orders
    FROM stg_orders
    GROUP BY customer_id
),
item_stats AS (
    SELECT o.customer_id, CAST(sum(i.quantity) AS BIGINT) AS total_items, count(DISTINCT i.product_id) AS unique_products
    FROM stg_orders o JOIN stg_order_items i ON o.order_id = i.order_id
    GROUP BY o.customer_id
),
churn_features AS (
    SELECT c.customer_id,
           CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(c.signup_date)) / 86400000000.0) AS BIGINT) AS customer_age_days,
           CAST(coalesce(os.total_orders, 0) AS BIGINT) AS total_orders,
           CAST(coalesce(os.total_spent, 0) AS DOUBLE) AS total_spent,
           CAST(coalesce(os.avg_order_value, 0) AS DOUBLE) AS avg_order_value,
           CAST(coalesce(os.days_since_last_order, 999) AS BIGINT) AS days_since_last_order,
           CAST(coalesce(os.cancelled_orders, 0) AS BIGINT) AS cancelled_orders,
           CAST(coalesce(os.returned_orders, 0) AS BIGINT) AS returned_orders,
           CAST(coalesce(os.completed_orders, 0) AS BIGINT) AS completed_orders,
           CAST(coalesce(it.total_items, 0) AS BIGINT) AS total_items,
           CAST(coalesce(it.unique_products, 0) AS BIGINT) AS unique_products,
           CAST(CASE WHEN coalesce(os.days_since_last_order, 999) > 30 THEN 1 ELSE 0 END AS INTEGER) AS is_churned,
           c.signup_date
    FROM stg_customers c
    LEFT JOIN order_stats os ON c.customer_id = os.customer_id
    LEFT JOIN item_stats it ON c.customer_id = it.customer_id
)
SELECT customer_id, customer_age_days, total_orders, total_spent, avg_order_value, days_since_last_order, cancelled_orders, returned_orders, completed_orders, total_items, unique_products, is_churned FROM churn_features
