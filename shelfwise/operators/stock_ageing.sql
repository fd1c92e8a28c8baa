WITH ${eligible}, effects AS (
    SELECT id, product_id, date, CASE WHEN location_dest_id IN (${pool}) THEN qty_done ELSE -qty_done END AS effect
    FROM stock_move_line
    WHERE state = 'done' AND date <= ${moment} AND product_id IN (SELECT product_id FROM eligible)
      AND (location_dest_id IN (${pool})) <> (location_id IN (${pool}))
), balance AS (
    SELECT product_id, SUM(effect) AS held FROM effects GROUP BY product_id
), arrivals AS (
    SELECT *, COALESCE(SUM(effect) OVER (PARTITION BY product_id ORDER BY date DESC, id DESC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
    FROM effects WHERE effect > 0
)
SELECT id AS line_id, product_id, date AS arrived_at,
       date_diff('day', CAST(date AS DATE), CAST(${moment} AS DATE)) AS age_days,
       CAST(LEAST(effect, held - newer) AS DECIMAL(38,4)) AS remaining_qty
FROM arrivals JOIN balance USING (product_id)
WHERE held > newer
