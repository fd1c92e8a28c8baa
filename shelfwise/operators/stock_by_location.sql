WITH ${eligible}
SELECT q.product_id, q.location_id,
       CAST(SUM(q.quantity) AS DECIMAL(38,4)) AS on_hand_qty,
       CAST(SUM(q.reserved_quantity) AS DECIMAL(38,4)) AS reserved_qty,
       CAST(SUM(q.quantity) - SUM(q.reserved_quantity) AS DECIMAL(38,4)) AS available_qty
FROM stock_quant q
WHERE q.product_id IN (SELECT product_id FROM eligible)
GROUP BY q.product_id, q.location_id
