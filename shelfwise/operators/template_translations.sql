WITH tmpl AS (
    SELECT id, name,
           CASE WHEN json_valid(name) AND json_type(CASE WHEN json_valid(name) THEN name END) = 'OBJECT'
                THEN name END AS obj
    FROM product_template
), keyed AS (
    SELECT id, unnest(json_keys(obj)) AS k, obj FROM tmpl WHERE obj IS NOT NULL
)
SELECT id AS template_id, k AS locale, json_extract_string(obj, '$."' || k || '"') AS text FROM keyed
UNION ALL
SELECT id AS template_id, CAST(NULL AS VARCHAR) AS locale, name AS text
FROM tmpl WHERE obj IS NULL AND name IS NOT NULL
