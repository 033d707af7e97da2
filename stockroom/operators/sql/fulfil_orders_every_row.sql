-- Pending orders per site in id order under the per-line check and every-row deduction rule.
WITH RECURSIVE bad AS (
    SELECT ol.order_id, bool_or(ol.quantity IS NULL OR ol.quantity <= 0) AS bad
    FROM order_lines ol JOIN customer_orders o ON o.order_id = ol.order_id GROUP BY 1
), runnable AS (
    SELECT o.order_id, o.site_id FROM customer_orders o LEFT JOIN bad b ON b.order_id = o.order_id
    WHERE o.status = 'RECEIVED' AND NOT COALESCE(b.bad, false)
), per_product AS (
    SELECT order_id, product_id, sum(quantity) AS q, max(quantity) AS top FROM order_lines GROUP BY 1, 2
), work AS (
    SELECT r.order_id, r.site_id,
        list_filter(list({'p': pp.product_id, 'q': pp.q, 'top': pp.top}), lambda d: d.p IS NOT NULL) AS need,
        row_number() OVER (PARTITION BY r.site_id ORDER BY r.order_id) AS k
    FROM runnable r LEFT JOIN per_product pp ON pp.order_id = r.order_id
    GROUP BY r.order_id, r.site_id
), start AS (
    SELECT site_id, list({'p': product_id, 'a': a, 'n': n, 'low': low}) AS state
    FROM (SELECT site_id, product_id, sum(quantity) AS a, count(*) AS n, min(quantity) AS low
          FROM stock_balances GROUP BY 1, 2)
    GROUP BY 1
),
walk AS (
    SELECT g.site_id, CAST(0 AS BIGINT) AS k, COALESCE(s.state, []) AS state, CAST(NULL AS BIGINT) AS order_id,
        CAST(NULL AS VARCHAR) AS outcome
    FROM (SELECT DISTINCT site_id FROM work) g LEFT JOIN start s ON s.site_id = g.site_id
    UNION ALL
    SELECT w.site_id, w.k + 1,
        CASE WHEN v.outcome = 'COMPLETED' THEN list_transform(w.state, lambda s: {'p': s.p, 'a': s.a - s.n * COALESCE(list_sum(list_transform(list_filter(x.need, lambda d: d.p = s.p), lambda d: d.q)), 0), 'n': s.n, 'low': s.low - COALESCE(list_sum(list_transform(list_filter(x.need, lambda d: d.p = s.p), lambda d: d.q)), 0)}) ELSE w.state END,
        x.order_id, v.outcome
    FROM walk w JOIN work x ON x.site_id = w.site_id AND x.k = w.k + 1,
    LATERAL (SELECT CASE WHEN NOT COALESCE(list_bool_and(list_transform(x.need, lambda d: d.top <= COALESCE(list_sum(list_transform(list_filter(w.state, lambda s: s.p = d.p), lambda s: s.a)), 0))), true) THEN 'FAILED' WHEN COALESCE(list_bool_or(list_transform(x.need, lambda d: list_bool_or(list_transform(list_filter(w.state, lambda s: s.p = d.p), lambda s: s.low - d.q < 0)))), false) THEN 'ERROR' ELSE 'COMPLETED' END AS outcome) v
),
outcomes AS (
    SELECT o.order_id, o.site_id,
        CASE WHEN o.status <> 'RECEIVED' THEN 'SKIPPED' WHEN COALESCE(b.bad, false) THEN 'ERROR'
             ELSE w.outcome END AS outcome,
        COALESCE(b.bad, false) AS bad_quantity
    FROM customer_orders o LEFT JOIN bad b ON b.order_id = o.order_id LEFT JOIN walk w ON w.order_id = o.order_id
)
SELECT order_id, site_id, outcome FROM outcomes
