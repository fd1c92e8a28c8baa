WITH ${eligible}, ${names}
SELECT q.product_id, n.display_name AS product_name, e.internal_ref,
       CAST(SUM(q.quantity) AS DECIMAL(38,4)) AS on_hand_qty,
       CAST(SUM(q.reserved_quantity) AS DECIMAL(38,4)) AS reserved_qty,
       CAST(SUM(q.quantity) - SUM(q.reserved_quantity) AS DECIMAL(38,4)) AS available_qty
FROM stock_quant q
JOIN eligible e ON e.product_id = q.product_id
JOIN names n ON n.template_id = e.product_tmpl_id
WHERE q.location_id IN (${pool})
GROUP BY q.product_id, n.display_name, e.internal_ref
ORDER BY on_hand_qty DESC NULLS FIRST, q.product_id
