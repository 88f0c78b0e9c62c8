-- Raw lines whose subtotal at cents is not the cent price times quantity.
SELECT item_id, order_id, preco_unit, quantidade, subtotal,
       CAST(round(CAST(preco_unit AS DECIMAL(18,2)) * quantidade, 2) AS DOUBLE) AS expected_subtotal
FROM raw_order_items
WHERE preco_unit IS NOT NULL AND quantidade IS NOT NULL AND subtotal IS NOT NULL
  AND CAST(subtotal AS DECIMAL(18,2)) <> round(CAST(preco_unit AS DECIMAL(18,2)) * quantidade, 2)
