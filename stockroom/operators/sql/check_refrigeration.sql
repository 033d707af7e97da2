-- MATCH when the line flag equals the catalogue flag exactly; null for unknown products.
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, site_id, requires_refrigeration AS flag,
        CASE WHEN regexp_matches(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid
    FROM delivery_lines
)
SELECT l.file_name, l.line_no, l.site_id,
    CASE WHEN p.product_id IS NULL THEN NULL
         WHEN l.flag IS NULL OR l.flag = '' OR l.flag <> p.requires_refrigeration THEN 'MISMATCH'
         ELSE 'MATCH' END AS verdict
FROM lines l LEFT JOIN products p ON p.product_id = l.pid
