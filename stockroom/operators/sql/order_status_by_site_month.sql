-- Orders, lines and units per site, month and trimmed upper-case status.
WITH per AS (SELECT order_id, count(*) AS n, sum(quantity) AS u FROM order_lines GROUP BY 1)
SELECT o.site_id, strftime(o.order_date, '%Y-%m') AS month,
    upper(regexp_replace(o.status, '^\s+|\s+$', '', 'g')) AS status,
    CAST(count(*) AS BIGINT) AS n_orders, CAST(COALESCE(sum(per.n), 0) AS BIGINT) AS n_lines,
    CAST(COALESCE(sum(per.u), 0) AS BIGINT) AS units
FROM customer_orders o LEFT JOIN per ON per.order_id = o.order_id
GROUP BY 1, 2, 3
