WITH lines AS (
    SELECT *, COALESCE(state = 'done' AND date < date_trunc('year', ${moment}), FALSE) AS closed FROM stock_move_line
)
SELECT MIN(id) AS id, product_id, CAST(NULL AS BIGINT) AS picking_id, location_id, location_dest_id, 'done' AS state,
       MAX(date) AS date, CAST(SUM(qty_done) AS DECIMAL(38,4)) AS qty_done, MAX(create_date) AS create_date, COUNT(*) AS line_count
FROM lines WHERE closed GROUP BY product_id, location_id, location_dest_id
UNION ALL
SELECT id, product_id, picking_id, location_id, location_dest_id, state, date, CAST(qty_done AS DECIMAL(38,4)), create_date, 1
FROM lines WHERE NOT closed
