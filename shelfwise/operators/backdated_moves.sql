WITH ${period}, ${eligible}
SELECT l.product_id, CAST(COUNT(*) AS BIGINT) AS late_lines,
       CAST(SUM(CASE WHEN l.location_dest_id IN (${pool}) THEN l.qty_done ELSE 0 END
                - CASE WHEN l.location_id IN (${pool}) THEN l.qty_done ELSE 0 END) AS DECIMAL(38,4)) AS late_net_qty,
       MIN(CAST(l.date AS DATE)) AS first_day
FROM stock_move_line l, p
WHERE l.state = 'done' AND l.date >= p.s AND l.date <= p.e
  AND (l.location_id IN (${pool}) OR l.location_dest_id IN (${pool}))
  AND l.create_date > ${report_time}
  AND l.product_id IN (SELECT product_id FROM eligible)
GROUP BY l.product_id
