WITH ${period}, ${eligible}, ${sale_lines}
SELECT id, product_id, picking_id, date, qty_done FROM sale_lines
