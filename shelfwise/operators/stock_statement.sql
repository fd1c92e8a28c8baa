WITH ${eligible}, lines AS (
    SELECT * FROM stock_move_line
    WHERE state = 'done' AND location_id <> location_dest_id AND product_id IN (SELECT product_id FROM eligible)
), postings AS (
    SELECT product_id, date, location_dest_id AS account, location_id AS other, qty_done AS qty FROM lines
    UNION ALL
    SELECT product_id, date, location_id, location_dest_id, -qty_done FROM lines
), months AS (
    SELECT product_id, account, CAST(date_trunc('month', date) AS DATE) AS month,
           COALESCE(SUM(qty) FILTER (o.usage = 'supplier'), 0) AS supplier_qty,
           COALESCE(SUM(qty) FILTER (o.usage = 'customer'), 0) AS customer_qty,
           COALESCE(SUM(qty) FILTER (o.usage = 'inventory'), 0) AS inventory_qty,
           COALESCE(SUM(qty) FILTER (o.usage = 'internal'), 0) AS internal_qty,
           COALESCE(SUM(qty) FILTER (o.usage IS NULL OR o.usage NOT IN ('supplier', 'customer', 'inventory', 'internal')), 0) AS other_qty,
           COALESCE(SUM(qty), 0) AS change
    FROM postings JOIN stock_location a ON a.id = account AND a.usage = 'internal' LEFT JOIN stock_location o ON o.id = other
    GROUP BY ALL
), closed AS (
    SELECT *, SUM(change) OVER (PARTITION BY product_id, account ORDER BY month) AS closing FROM months
)
SELECT product_id, account AS location_id, month, CAST(closing - change AS DECIMAL(38,4)) AS opening_qty,
       supplier_qty, customer_qty, inventory_qty, internal_qty, other_qty, CAST(closing AS DECIMAL(38,4)) AS closing_qty
FROM closed
