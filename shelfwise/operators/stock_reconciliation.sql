WITH ${eligible}, ledger AS (
    SELECT l.product_id,
           COALESCE(SUM(CASE WHEN l.location_dest_id IN (${pool}) AND l.location_id NOT IN (${pool}) THEN l.qty_done
                             WHEN l.location_id IN (${pool}) AND l.location_dest_id NOT IN (${pool}) THEN -l.qty_done
                             ELSE 0 END), 0) AS ledger_qty
    FROM stock_move_line l
    WHERE l.state = 'done' AND l.date <= ${moment}
      AND (l.location_id IN (${pool}) OR l.location_dest_id IN (${pool}))
      AND l.product_id IN (SELECT product_id FROM eligible)
    GROUP BY l.product_id
), snapshot AS (
    SELECT product_id, SUM(quantity) AS snapshot_qty FROM stock_quant
    WHERE location_id IN (${pool}) AND product_id IN (SELECT product_id FROM eligible)
    GROUP BY product_id
)
SELECT COALESCE(l.product_id, s.product_id) AS product_id,
       CAST(COALESCE(l.ledger_qty, 0) AS DECIMAL(38,4)) AS ledger_qty,
       CAST(COALESCE(s.snapshot_qty, 0) AS DECIMAL(38,4)) AS snapshot_qty,
       CAST(COALESCE(s.snapshot_qty, 0) - COALESCE(l.ledger_qty, 0) AS DECIMAL(38,4)) AS difference
FROM ledger l FULL OUTER JOIN snapshot s ON l.product_id = s.product_id
