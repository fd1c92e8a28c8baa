SELECT CAST(id AS BIGINT) AS id, CAST(product_id AS BIGINT) AS product_id,
       CAST(picking_id AS BIGINT) AS picking_id, CAST(location_id AS BIGINT) AS location_id,
       CAST(location_dest_id AS BIGINT) AS location_dest_id, CAST(state AS VARCHAR) AS state,
       CAST(date AS TIMESTAMP) AS date, CAST(qty_done AS DECIMAL(18,4)) AS qty_done
FROM stock_move_line
