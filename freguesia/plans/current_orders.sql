SELECT order_id, customer_id, status, total AS order_total, created_at AS order_date,
       date_trunc('month', created_at)::TIMESTAMP AS order_month,
       coalesce(status = 'entregue', false) AS is_completed
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY coalesce(nullif(list_position(['devolvido', 'entregue', 'cancelado', 'processando'], status), 0), 5),
             created_at DESC NULLS LAST, total DESC NULLS LAST, customer_id DESC, status ASC NULLS LAST) = 1
