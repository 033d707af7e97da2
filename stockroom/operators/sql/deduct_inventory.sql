-- Stock rows after the outbound run: each completed order, in id order, takes its units from the product's fullest rows first.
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
        CASE WHEN v.outcome = 'COMPLETED' THEN list_transform(w.state, lambda s: {'p': s.p, 'a': s.a - COALESCE(list_sum(list_transform(list_filter(x.need, lambda d: d.p = s.p), lambda d: d.q)), 0), 'n': s.n, 'low': s.low}) ELSE w.state END,
        x.order_id, v.outcome
    FROM walk w JOIN work x ON x.site_id = w.site_id AND x.k = w.k + 1,
    LATERAL (SELECT CASE WHEN COALESCE(list_bool_and(list_transform(x.need, lambda d: d.q <= COALESCE(list_sum(list_transform(list_filter(w.state, lambda s: s.p = d.p), lambda s: s.a)), 0))), true) THEN 'COMPLETED' ELSE 'FAILED' END AS outcome) v
),
outcomes AS (
    SELECT o.order_id, o.site_id,
        CASE WHEN o.status <> 'RECEIVED' THEN 'SKIPPED' WHEN COALESCE(b.bad, false) THEN 'ERROR'
             ELSE w.outcome END AS outcome,
        COALESCE(b.bad, false) AS bad_quantity
    FROM customer_orders o LEFT JOIN bad b ON b.order_id = o.order_id LEFT JOIN walk w ON w.order_id = o.order_id
),
dwork AS (
    SELECT o.site_id, pp.product_id, o.order_id, pp.q AS need,
        row_number() OVER (PARTITION BY o.site_id, pp.product_id ORDER BY o.order_id) AS k
    FROM outcomes o JOIN per_product pp ON pp.order_id = o.order_id WHERE o.outcome = 'COMPLETED'
), rows0 AS (
    SELECT site_id, product_id, list({'inv': inventory_id, 'loc': location_id, 'q': quantity}) AS rows
    FROM stock_balances GROUP BY 1, 2
), dwalk AS (
    SELECT g.site_id, g.product_id, CAST(0 AS BIGINT) AS k, r.rows
    FROM (SELECT DISTINCT site_id, product_id FROM dwork) g
    JOIN rows0 r ON r.site_id = g.site_id AND r.product_id = g.product_id
    UNION ALL
    SELECT w.site_id, w.product_id, w.k + 1,
        list_transform(w.rows, lambda r: {'inv': r.inv, 'loc': r.loc,
            'q': r.q - COALESCE(list_sum(list_transform(list_filter(t.takes, lambda e: e.inv = r.inv), lambda e: e.take)), 0)})
    FROM dwalk w JOIN dwork x ON x.site_id = w.site_id AND x.product_id = w.product_id AND x.k = w.k + 1,
    LATERAL (
        SELECT list_sort(list_transform(list_filter(w.rows, lambda r: r.q > 0),
            lambda r: {'nq': -r.q, 'loc': r.loc, 'inv': r.inv, 'q': r.q})) AS srt
    ) s,
    LATERAL (
        SELECT list_transform(range(1, len(s.srt) + 1), lambda i: {'inv': s.srt[i].inv,
            'take': least(s.srt[i].q, greatest(x.need - COALESCE(list_sum(list_transform(
                list_slice(s.srt, 1, i - 1), lambda e: e.q)), 0), 0))}) AS takes
    ) t
), after AS (
    SELECT u.r.inv AS inventory_id, u.r.q AS quantity
    FROM (SELECT unnest(arg_max(rows, k)) AS r FROM dwalk GROUP BY site_id, product_id) u
)
SELECT s.inventory_id, s.site_id, s.product_id, s.location_id, COALESCE(a.quantity, s.quantity) AS quantity
FROM stock_balances s LEFT JOIN after a ON a.inventory_id = s.inventory_id
