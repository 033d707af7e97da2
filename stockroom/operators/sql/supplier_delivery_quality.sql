-- Per trimmed delivery supplier: deliveries, lines and failing lines by reason.
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) *,
        CASE WHEN regexp_matches(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
        CASE WHEN regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS BIGINT) END AS qty
    FROM delivery_lines
), sup AS (
    SELECT DISTINCT ON (file_name) file_name, regexp_replace(supplier_name, '^\s+|\s+$', '', 'g') AS supplier FROM lines
    WHERE supplier_name IS NOT NULL AND regexp_replace(supplier_name, '^\s+|\s+$', '', 'g') <> ''
    ORDER BY file_name, line_no
), judged AS (
    SELECT l.file_name, s.supplier,
        CASE WHEN p.product_id IS NULL THEN 'UNKNOWN_PRODUCT'
             WHEN l.requires_refrigeration IS NULL OR l.requires_refrigeration = ''
                  OR l.requires_refrigeration <> p.requires_refrigeration THEN 'FLAG_MISMATCH'
             WHEN l.requires_refrigeration NOT IN ('Y', 'N') THEN 'BAD_FLAG'
             WHEN l.qty IS NULL OR l.qty <= 0 THEN 'BAD_QUANTITY' END AS reason
    FROM lines l LEFT JOIN products p ON p.product_id = l.pid LEFT JOIN sup s ON s.file_name = l.file_name
)
SELECT supplier, CAST(count(DISTINCT file_name) AS BIGINT) AS n_deliveries, CAST(count(*) AS BIGINT) AS n_lines,
    CAST(count(*) FILTER (WHERE reason = 'UNKNOWN_PRODUCT') AS BIGINT) AS n_unknown_product,
    CAST(count(*) FILTER (WHERE reason IN ('FLAG_MISMATCH', 'BAD_FLAG')) AS BIGINT) AS n_flag,
    CAST(count(*) FILTER (WHERE reason = 'BAD_QUANTITY') AS BIGINT) AS n_bad_quantity,
    CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS DOUBLE) / count(*) AS invalid_share
FROM judged GROUP BY supplier
