WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM raw_order_items
    WHERE item_id IS NOT NULL AND product_id IS NOT NULL
      AND order_id IN (SELECT order_id FROM raw_orders WHERE status = 'entregue' AND order_id IS NOT NULL AND customer_id IS NOT NULL)
), holding AS (
    SELECT product_id, count(*) AS baskets FROM baskets GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
), total AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM baskets)
SELECT product_a, product_b, orders_together, orders_together / n AS support,
       orders_together * n / (ha.baskets * hb.baskets) AS lift
FROM pairs JOIN holding ha ON ha.product_id = product_a JOIN holding hb ON hb.product_id = product_b, total
