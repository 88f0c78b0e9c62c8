WITH current AS (
    SELECT order_id, customer_id, status, created_at AS order_date
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY coalesce(nullif(list_position(['devolvido', 'entregue', 'cancelado', 'processando'], status), 0), 5),
                 created_at DESC NULLS LAST, total DESC NULLS LAST, customer_id DESC, status ASC NULLS LAST) = 1
), placed AS (
    SELECT o.*, c.cidade AS city, c.estado AS state
    FROM current o
    LEFT JOIN (SELECT * FROM raw_customers WHERE email IS NOT NULL) c ON c.customer_id = o.customer_id
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY CASE WHEN order_date IS NOT NULL AND (signup_date IS NULL OR signup_date <= order_date) THEN 0 ELSE 1 END,
                 CASE WHEN signup_date <= order_date THEN signup_date END DESC NULLS LAST,
                 signup_date ASC NULLS FIRST, estado ASC NULLS LAST, cidade ASC NULLS LAST) = 1
), lines AS (
    SELECT DISTINCT item_id, order_id, product_id, quantidade AS quantity, preco_unit, subtotal
    FROM raw_order_items
    WHERE item_id IS NOT NULL AND order_id IS NOT NULL
), categories AS (
    SELECT product_id, min(categoria) AS categoria FROM raw_products GROUP BY product_id
)
SELECT item_id, order_id, customer_id, product_id, order_date, status, categoria, city, state, quantity, subtotal
FROM lines JOIN placed USING (order_id) LEFT JOIN categories USING (product_id)
