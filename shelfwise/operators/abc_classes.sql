WITH ${period}, ${eligible}, ${sale_lines}, totals AS (
    SELECT product_id, SUM(qty_done) AS sold FROM sale_lines GROUP BY product_id HAVING SUM(qty_done) > 0
), ranked AS (
    SELECT *, row_number() OVER w AS place, SUM(sold) OVER w AS up_to, SUM(sold) OVER () AS total
    FROM totals WINDOW w AS (ORDER BY sold DESC, product_id ROWS UNBOUNDED PRECEDING)
), whole AS (
    SELECT *, CAST(up_to * 10000 AS HUGEINT) AS n, CAST(total * 10000 AS HUGEINT) AS d FROM ranked
)
SELECT product_id, CAST(sold AS DECIMAL(38,4)) AS total_sold, place AS sales_rank,
       CAST(CAST((n * 20000 + d) // (2 * d) AS DECIMAL(20,0)) * 0.0001 AS DECIMAL(20,4)) AS cumulative_share,
       CASE WHEN (up_to - sold) * 5 < total * 4 THEN 'A' WHEN (up_to - sold) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM whole
