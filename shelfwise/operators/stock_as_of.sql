WITH ${eligible}
SELECT l.product_id,
       CAST(COALESCE(SUM(CASE WHEN l.location_dest_id IN (${pool}) AND l.location_id NOT IN (${pool}) THEN l.qty_done
                              WHEN l.location_id IN (${pool}) AND l.location_dest_id NOT IN (${pool}) THEN -l.qty_done
                              ELSE 0 END), 0) AS DECIMAL(38,4)) AS balance_qty,
       MAX(l.date) AS last_move
FROM stock_move_line l
WHERE l.state = 'done' AND l.date <= ${moment}
  AND (l.location_id IN (${pool}) OR l.location_dest_id IN (${pool}))
  AND l.product_id IN (SELECT product_id FROM eligible)
GROUP BY l.product_id
