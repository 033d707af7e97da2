-- One header per delivery: REJECTED without a usable supplier, else RECEIVED with a new id dated 2026-07-01.
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) *,
        CASE WHEN regexp_matches(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
        CASE WHEN regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS BIGINT) END AS qty
    FROM delivery_lines
), valid AS (
    SELECT l.file_name, count(*) AS n FROM lines l JOIN products p ON p.product_id = l.pid
    WHERE l.requires_refrigeration IS NOT NULL AND l.requires_refrigeration <> ''
      AND l.requires_refrigeration = p.requires_refrigeration AND l.requires_refrigeration IN ('Y', 'N')
      AND l.qty IS NOT NULL AND l.qty > 0
    GROUP BY 1
), sup AS (
    SELECT DISTINCT ON (file_name) file_name, supplier_name AS supplier FROM lines
    WHERE supplier_name IS NOT NULL AND regexp_replace(supplier_name, '^\s+|\s+$', '', 'g') <> ''
    ORDER BY file_name, line_no
), heads AS (
    SELECT d.file_name, d.site_id, d.received_at, s.supplier,
        CASE WHEN s.supplier IS NULL OR length(s.supplier) > 100 THEN 'REJECTED' ELSE 'RECEIVED' END AS verdict
    FROM (SELECT file_name, first(site_id) AS site_id, min(received_at) AS received_at FROM lines GROUP BY 1) d
    LEFT JOIN sup s ON s.file_name = d.file_name
), ids AS (
    SELECT file_name, COALESCE((SELECT max(receipt_id) FROM receipts), 0)
        + row_number() OVER (ORDER BY received_at, file_name) AS receipt_id
    FROM heads WHERE verdict = 'RECEIVED'
)
SELECT h.file_name, h.site_id, h.supplier, h.verdict, CAST(COALESCE(v.n, 0) AS BIGINT) AS n_lines,
    CAST(i.receipt_id AS BIGINT) AS receipt_id,
    CASE WHEN h.verdict = 'RECEIVED' THEN TIMESTAMP '2026-07-01 00:00:00' END AS receipt_date
FROM heads h LEFT JOIN valid v ON v.file_name = h.file_name LEFT JOIN ids i ON i.file_name = h.file_name
