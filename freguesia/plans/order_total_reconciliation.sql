-- Distinct (order, total) pairs whose total differs from the cent sum of line subtotals.
WITH stg_orders AS (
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
pairs AS (SELECT DISTINCT order_id, order_total FROM stg_orders),
lines AS (SELECT order_id, sum(CAST(subtotal AS DECIMAL(18,2))) AS lines_total FROM stg_order_items GROUP BY order_id)
SELECT p.order_id, p.order_total, CAST(l.lines_total AS DOUBLE) AS lines_total,
       CAST(CAST(p.order_total AS DECIMAL(18,2)) - l.lines_total AS DOUBLE) AS difference
FROM pairs p LEFT JOIN lines l ON p.order_id = l.order_id
WHERE CAST(p.order_total AS DECIMAL(18,2)) - l.lines_total IS NULL OR CAST(p.order_total AS DECIMAL(18,2)) - l.lines_total <> 0
