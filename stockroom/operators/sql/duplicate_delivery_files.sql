-- Deliveries with at least one line landed more than once.
WITH per AS (SELECT file_name, line_no, first(site_id) AS site_id, count(*) AS c FROM delivery_lines GROUP BY 1, 2)
SELECT file_name, first(site_id) AS site_id, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_lines,
    CAST(max(c) AS BIGINT) AS copies
FROM per GROUP BY file_name HAVING max(c) > 1
