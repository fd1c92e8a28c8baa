WITH prod AS (
    SELECT id, product_tmpl_id, active,
           CASE WHEN length(regexp_replace(default_code, '^\s+|\s+$', '', 'g')) > 0
                THEN lower(regexp_replace(default_code, '^\s+|\s+$', '', 'g')) END AS code_key
    FROM product_product
), shared AS (
    SELECT code_key FROM prod WHERE code_key IS NOT NULL GROUP BY code_key HAVING COUNT(*) > 1
), checked AS (
    SELECT p.id AS product_id,
        CASE WHEN t.id IS NULL THEN 'missing_template'
             WHEN p.active IS NULL THEN 'null_active'
             WHEN p.code_key IS NULL THEN 'missing_code'
             WHEN s.code_key IS NOT NULL THEN 'shared_code' END AS reason
    FROM prod p
    LEFT JOIN product_template t ON t.id = p.product_tmpl_id
    LEFT JOIN shared s ON s.code_key = p.code_key
)
SELECT product_id, reason FROM checked WHERE reason IS NOT NULL
