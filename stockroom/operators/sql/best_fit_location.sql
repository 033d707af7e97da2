-- For each valid line alone, the compatible location with the smallest (free, location_id).
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) *,
        CASE WHEN regexp_matches(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
        CASE WHEN regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS BIGINT) END AS qty
    FROM delivery_lines
), valid AS (
    SELECT l.file_name, l.line_no, l.site_id, l.qty, p.requires_refrigeration AS pflag
    FROM lines l JOIN products p ON p.product_id = l.pid
    WHERE l.requires_refrigeration IS NOT NULL AND l.requires_refrigeration <> ''
      AND l.requires_refrigeration = p.requires_refrigeration AND l.requires_refrigeration IN ('Y', 'N')
      AND l.qty IS NOT NULL AND l.qty > 0
)
SELECT v.file_name, v.line_no, v.site_id,
    (SELECT loc.location_id FROM storage_locations loc
     WHERE loc.site_id = v.site_id AND loc.is_refrigerated = v.pflag AND loc.capacity - loc.used_capacity >= v.qty
     ORDER BY loc.capacity - loc.used_capacity, loc.location_id LIMIT 1) AS location_id
FROM valid v
