WITH ${period}, ${eligible}, ${sale_lines}
SELECT product_id, CAST(date AS DATE) AS day, CAST(SUM(qty_done) AS DECIMAL(38,4)) AS sold_qty,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM sale_lines GROUP BY product_id, CAST(date AS DATE)
