-- EXISTS when the line's product text, read as a whole number, is a catalogue id.
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, site_id,
        CASE WHEN regexp_matches(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid
    FROM delivery_lines
)
SELECT l.file_name, l.line_no, l.site_id,
    CASE WHEN EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.pid) THEN 'EXISTS' ELSE 'NOT_FOUND' END AS verdict
FROM lines l
