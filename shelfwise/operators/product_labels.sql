WITH ${names}
SELECT pp.id AS product_id, n.display_name AS product_name, pp.default_code AS internal_ref
FROM product_product pp JOIN names n ON n.template_id = pp.product_tmpl_id
