WITH checked AS (
    SELECT q.id,
        CASE WHEN pp.id IS NULL THEN 'unknown_product'
             WHEN q.quantity < 0 THEN 'negative_quantity'
             WHEN q.reserved_quantity IS NULL THEN 'missing_reserved'
             WHEN q.reserved_quantity > q.quantity THEN 'over_reserved' END AS reason
    FROM stock_quant q LEFT JOIN product_product pp ON pp.id = q.product_id
)
SELECT id, reason FROM checked WHERE reason IS NOT NULL
