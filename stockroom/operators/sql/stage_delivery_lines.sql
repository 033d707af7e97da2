-- Typed, de-duplicated delivery lines with the delivery's first non-blank supplier and its sequence in the site.
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM delivery_lines),
sup AS (
    SELECT DISTINCT ON (file_name) file_name, supplier_name AS supplier FROM lines
    WHERE supplier_name IS NOT NULL AND regexp_replace(supplier_name, '^\s+|\s+$', '', 'g') <> ''
    ORDER BY file_name, line_no
),
dels AS (
    SELECT file_name, site_id, CAST(dense_rank() OVER (PARTITION BY site_id ORDER BY received_at, file_name) AS BIGINT) AS delivery_seq
    FROM (SELECT file_name, first(site_id) AS site_id, min(received_at) AS received_at FROM lines GROUP BY file_name)
)
SELECT l.file_name, l.line_no, l.site_id, d.delivery_seq, l.received_at, s.supplier, l.test_id,
    CASE WHEN regexp_matches(regexp_replace(l.product_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(l.product_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS product_id_num,
    l.requires_refrigeration AS flag,
    CASE WHEN regexp_matches(regexp_replace(l.quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(l.quantity, '^\s+|\s+$', '', 'g') AS BIGINT) END AS quantity_num
FROM lines l JOIN dels d ON d.file_name = l.file_name LEFT JOIN sup s ON s.file_name = l.file_name
