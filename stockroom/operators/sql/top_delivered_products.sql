-- Per site, the ten products with the most units on valid lines (ties by product id).
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) *,
        CASE WHEN regexp_matches(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
        CASE WHEN regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS BIGINT) END AS qty
    FROM delivery_lines
), valid AS (
    SELECT l.site_id, l.pid, l.qty FROM lines l JOIN products p ON p.product_id = l.pid
    WHERE l.requires_refrigeration IS NOT NULL AND l.requires_refrigeration <> ''
      AND l.requires_refrigeration = p.requires_refrigeration AND l.requires_refrigeration IN ('Y', 'N')
      AND l.qty IS NOT NULL AND l.qty > 0
), per AS (
    SELECT site_id, pid AS product_id, CAST(sum(qty) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS n_lines
    FROM valid GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY units DESC, product_id) AS rank FROM per
)
SELECT site_id, CAST(rank AS INTEGER) AS rank, product_id, units, n_lines FROM ranked WHERE rank <= 10
