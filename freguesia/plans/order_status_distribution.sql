-- Each raw status as spelled, its rows and whether it is known.
SELECT status, count(*) AS orders,
       coalesce(status IN ('entregue', 'cancelado', 'processando', 'devolvido'), false) AS is_known
FROM raw_orders GROUP BY status
