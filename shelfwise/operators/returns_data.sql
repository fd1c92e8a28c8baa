WITH ${period}, ${eligible}
SELECT l.product_id, CAST(SUM(l.qty_done) AS DECIMAL(38,4)) AS returned_qty,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM stock_move_line l, p
WHERE l.state = 'done' AND l.date >= p.s AND l.date <= p.e
  AND l.location_id IN (${dests}) AND l.location_dest_id IN (${pool})
  AND l.product_id IN (SELECT product_id FROM eligible)
GROUP BY l.product_id
