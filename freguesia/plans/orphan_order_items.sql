-- Raw lines naming an order id absent from the raw orders.
SELECT * FROM raw_order_items i
WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
