-- Per site and landing day: deliveries, lines, valid lines and valid units.
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) *,
        CASE WHEN regexp_matches(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
        CASE WHEN regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS BIGINT) END AS qty
    FROM delivery_lines
), judged AS (
    SELECT l.*, (p.product_id IS NOT NULL AND l.requires_refrigeration IS NOT NULL AND l.requires_refrigeration <> ''
                 AND l.requires_refrigeration = p.requires_refrigeration AND l.requires_refrigeration IN ('Y', 'N')
                 AND l.qty IS NOT NULL AND l.qty > 0) AS ok
    FROM lines l LEFT JOIN products p ON p.product_id = l.pid
)
SELECT site_id, CAST(received_at AS DATE) AS day, CAST(count(DISTINCT file_name) AS BIGINT) AS n_deliveries,
    CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n_valid,
    CAST(COALESCE(sum(qty) FILTER (WHERE ok), 0) AS BIGINT) AS valid_units
FROM judged GROUP BY 1, 2
