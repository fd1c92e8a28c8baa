WITH ${eligible}, contents AS (
    SELECT DISTINCT picking_id, product_id
    FROM stock_move_line
    WHERE state = 'done' AND qty_done > 0 AND location_id IN (${pool})
      AND location_dest_id IN (${dests}) AND location_dest_id NOT IN (${pool})
      AND picking_id IN (SELECT id FROM stock_picking WHERE picking_type_id IN (${types}) AND location_dest_id IN (${dests}))
      AND product_id IN (SELECT product_id FROM eligible)
), n AS (
    SELECT product_id, COUNT(*) AS n FROM contents GROUP BY product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS pair_transfers,
       any_value(na.n) AS a_transfers, any_value(nb.n) AS b_transfers,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT picking_id) FROM contents) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM contents a JOIN contents b ON a.picking_id = b.picking_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= ${least}
