WITH RECURSIVE ${eligible}, held AS (
    SELECT id AS location_id, id AS holder FROM (
        SELECT id FROM stock_location UNION SELECT location_id FROM stock_location UNION SELECT location_id FROM stock_quant)
    WHERE id IS NOT NULL
    UNION
    SELECT held.location_id, l.location_id FROM held JOIN stock_location l ON l.id = held.holder WHERE l.location_id IS NOT NULL
)
SELECT product_id, holder AS location_id, CAST(SUM(quantity) AS DECIMAL(38,4)) AS on_hand_qty,
       CAST(SUM(reserved_quantity) AS DECIMAL(38,4)) AS reserved_qty,
       CAST(SUM(quantity) - SUM(reserved_quantity) AS DECIMAL(38,4)) AS available_qty
FROM stock_quant JOIN held USING (location_id)
WHERE product_id IN (SELECT product_id FROM eligible)
GROUP BY product_id, holder
