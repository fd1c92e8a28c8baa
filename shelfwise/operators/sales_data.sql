WITH ${period}, ${eligible}, ${names}, ${sale_lines}
SELECT s.product_id, n.display_name AS product_name, e.internal_ref,
       CAST(SUM(s.qty_done) AS DECIMAL(38,4)) AS total_sold
FROM sale_lines s
JOIN eligible e ON e.product_id = s.product_id
JOIN names n ON n.template_id = e.product_tmpl_id
GROUP BY s.product_id, n.display_name, e.internal_ref
ORDER BY total_sold DESC NULLS FIRST, s.product_id
