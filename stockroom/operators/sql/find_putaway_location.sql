-- For each valid line alone: the holding location with the smallest (free, id) if one fits, else plain best fit.
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) *,
        CASE WHEN regexp_matches(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
        CASE WHEN regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS BIGINT) END AS qty
    FROM delivery_lines
), valid AS (
    SELECT l.file_name, l.line_no, l.site_id, l.qty, l.pid, p.requires_refrigeration AS pflag
    FROM lines l JOIN products p ON p.product_id = l.pid
    WHERE l.requires_refrigeration IS NOT NULL AND l.requires_refrigeration <> ''
      AND l.requires_refrigeration = p.requires_refrigeration AND l.requires_refrigeration IN ('Y', 'N')
      AND l.qty IS NOT NULL AND l.qty > 0
), cand AS (
    SELECT v.file_name, v.line_no, loc.location_id, loc.location_code,
        CASE WHEN EXISTS (SELECT 1 FROM stock_balances s WHERE s.location_id = loc.location_id AND s.product_id = v.pid)
             THEN 0 ELSE 1 END AS tier,
        loc.capacity - loc.used_capacity AS free
    FROM valid v JOIN storage_locations loc
      ON loc.site_id = v.site_id AND loc.is_refrigerated = v.pflag AND loc.capacity - loc.used_capacity >= v.qty
), best AS (
    SELECT DISTINCT ON (file_name, line_no) * FROM cand ORDER BY file_name, line_no, tier, free, location_id
)
SELECT v.file_name, v.line_no, v.site_id, b.location_id, b.location_code,
    CASE WHEN b.tier = 0 THEN 'SAME_PRODUCT' WHEN b.tier = 1 THEN 'BEST_FIT' END AS rule
FROM valid v LEFT JOIN best b ON b.file_name = v.file_name AND b.line_no = v.line_no
