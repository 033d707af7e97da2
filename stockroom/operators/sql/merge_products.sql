-- Insert-only product merge: per feed row ADDED, SKIPPED, REJECTED_CONSTRAINT or INVALID.
WITH rows AS (
    SELECT *,
        CASE WHEN regexp_matches(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
        (NULLIF(product_name, '') IS NOT NULL AND length(product_name) <= 100
         AND COALESCE(requires_refrigeration IN ('Y', 'N'), false)
         AND (NULLIF(unit_of_measure, '') IS NULL OR length(unit_of_measure) <= 20)) AS valid
    FROM product_updates
    WHERE product_id IS NOT NULL AND regexp_replace(product_id, '^\s+|\s+$', '', 'g') <> ''
), ranked AS (
    SELECT *, min(CASE WHEN valid THEN (file_name, row_no) END) OVER (PARTITION BY pid) AS first_valid FROM rows
)
SELECT file_name, row_no, pid AS product_id,
    CASE WHEN pid IS NULL THEN 'INVALID'
         WHEN pid IN (SELECT product_id FROM products) THEN 'SKIPPED'
         WHEN (file_name, row_no) = first_valid THEN 'ADDED'
         WHEN first_valid IS NOT NULL AND (file_name, row_no) > first_valid THEN 'SKIPPED'
         ELSE 'REJECTED_CONSTRAINT' END AS action
FROM ranked
