SELECT product_id, picking_id, location_id, location_dest_id, state, date, qty_done,
       CAST(COUNT(*) AS BIGINT) AS copies, MIN(id) AS first_id
FROM stock_move_line
GROUP BY product_id, picking_id, location_id, location_dest_id, state, date, qty_done
HAVING COUNT(*) >= 2
