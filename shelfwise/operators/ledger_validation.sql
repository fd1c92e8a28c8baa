WITH checked AS (
    SELECT l.id,
        CASE WHEN pp.id IS NULL THEN 'unknown_product'
             WHEN src.id IS NULL OR dst.id IS NULL THEN 'unknown_location'
             WHEN l.picking_id IS NOT NULL AND sp.id IS NULL THEN 'unknown_picking'
             WHEN l.state IS NULL THEN 'missing_state'
             WHEN l.qty_done IS NULL THEN 'missing_quantity' END AS reason
    FROM stock_move_line l
    LEFT JOIN product_product pp ON pp.id = l.product_id
    LEFT JOIN stock_location src ON src.id = l.location_id
    LEFT JOIN stock_location dst ON dst.id = l.location_dest_id
    LEFT JOIN stock_picking sp ON sp.id = l.picking_id
)
SELECT id, reason FROM checked WHERE reason IS NOT NULL
