WITH ${eligible}, effects AS (
    SELECT id, product_id, date, CASE WHEN location_dest_id IN (${pool}) THEN qty_done ELSE -qty_done END AS effect
    FROM stock_move_line
    WHERE state = 'done' AND date <= ${moment} AND product_id IN (SELECT product_id FROM eligible)
      AND (location_dest_id IN (${pool})) <> (location_id IN (${pool}))
), laid AS (
    SELECT *, SUM(ABS(effect)) OVER (PARTITION BY product_id, effect > 0 ORDER BY date, id ROWS UNBOUNDED PRECEDING) AS stop
    FROM effects WHERE effect <> 0
), arrived AS (
    SELECT product_id, SUM(effect) AS total FROM effects WHERE effect > 0 GROUP BY product_id
), traced AS (
    SELECT d.id AS departure_id, a.id AS arrival_id, d.product_id,
           LEAST(a.stop, d.stop) - GREATEST(a.stop - a.effect, d.stop + d.effect) AS qty,
           date_diff('day', CAST(a.date AS DATE), CAST(d.date AS DATE)) AS days_held
    FROM laid d JOIN laid a ON a.product_id = d.product_id AND a.effect > 0
         AND a.stop > d.stop + d.effect AND a.stop - a.effect < d.stop
    WHERE d.effect < 0
    UNION ALL
    SELECT id, NULL, product_id, LEAST(-effect, stop - COALESCE(total, 0)), NULL
    FROM laid LEFT JOIN arrived USING (product_id) WHERE effect < 0 AND stop > COALESCE(total, 0)
)
SELECT departure_id, arrival_id, product_id, CAST(qty AS DECIMAL(38,4)) AS traced_qty, days_held FROM traced
