-- One day's cycle: the inbound run, its placements added to stock, then pending orders fulfilled against that stock.
WITH RECURSIVE lines AS (
    SELECT DISTINCT ON (file_name, line_no) *,
        CASE WHEN regexp_matches(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
        CASE WHEN regexp_matches(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS BIGINT) END AS qty
    FROM delivery_lines
), sup AS (
    SELECT DISTINCT ON (file_name) file_name, supplier_name AS supplier FROM lines
    WHERE supplier_name IS NOT NULL AND regexp_replace(supplier_name, '^\s+|\s+$', '', 'g') <> ''
    ORDER BY file_name, line_no
), checked AS (
    SELECT l.file_name, l.line_no, l.site_id, l.received_at, l.test_id, l.pid, l.qty,
        l.product_id AS product_text, l.quantity AS quantity_text, l.description,
        CASE WHEN p.product_id IS NULL THEN 'UNKNOWN_PRODUCT'
             WHEN l.requires_refrigeration IS NULL OR l.requires_refrigeration = ''
                  OR l.requires_refrigeration <> p.requires_refrigeration THEN 'FLAG_MISMATCH'
             WHEN l.requires_refrigeration NOT IN ('Y', 'N') THEN 'BAD_FLAG'
             WHEN l.qty IS NULL OR l.qty <= 0 THEN 'BAD_QUANTITY' END AS reason,
        l.expected_cpp_exit, l.expected_db_status, p.requires_refrigeration AS flag,
        p.product_name AS catalog_name, l.requires_refrigeration AS line_flag, p.product_id IS NOT NULL AS known,
        (p.product_id IS NOT NULL AND l.requires_refrigeration IS NOT NULL AND l.requires_refrigeration <> ''
         AND l.requires_refrigeration = p.requires_refrigeration AND l.requires_refrigeration IN ('Y', 'N')
         AND l.qty IS NOT NULL AND l.qty > 0) AS ok,
        (s.supplier IS NULL OR length(s.supplier) > 100) AS rejected
    FROM lines l LEFT JOIN products p ON p.product_id = l.pid LEFT JOIN sup s ON s.file_name = l.file_name
), held AS (
    SELECT location_id, list(DISTINCT product_id) AS products FROM stock_balances GROUP BY 1
), start AS (
    SELECT l.site_id, l.is_refrigerated AS flag,
        list({'id': l.location_id, 'free': l.capacity - l.used_capacity, 'held': COALESCE(h.products, [])}) AS state
    FROM storage_locations l LEFT JOIN held h ON h.location_id = l.location_id
    GROUP BY 1, 2
),
walk_work AS (
    SELECT *, flag AS wflag, true AS consume,
        row_number() OVER (PARTITION BY site_id, flag ORDER BY received_at, file_name, line_no) AS k
    FROM checked WHERE ok AND NOT rejected
), walk AS (
    SELECT g.site_id, g.wflag, CAST(0 AS BIGINT) AS k, s.state, CAST(NULL AS BIGINT) AS loc, CAST(NULL AS INTEGER) AS tier,
        CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no, CAST(NULL AS BIGINT) AS pid,
        CAST(NULL AS BIGINT) AS qty, CAST(NULL AS TIMESTAMP) AS received_at
    FROM (SELECT DISTINCT site_id, wflag FROM walk_work) g
    LEFT JOIN start s ON s.site_id = g.site_id AND s.flag = g.wflag
    UNION ALL
    SELECT w.site_id, w.wflag, w.k + 1,
        CASE WHEN c.best IS NULL OR NOT x.consume THEN w.state
             ELSE list_transform(w.state, lambda s: CASE WHEN s.id = c.best.i
                  THEN {'id': s.id, 'free': s.free - x.qty, 'held': list_append(s.held, x.pid)} ELSE s END) END,
        c.best.i, c.best.t, x.file_name, x.line_no, x.pid, x.qty, x.received_at
    FROM walk w
    JOIN walk_work x ON x.site_id = w.site_id AND x.wflag = w.wflag AND x.k = w.k + 1,
    LATERAL (
        SELECT list_min(list_transform(list_filter(COALESCE(w.state, []), lambda s: s.free >= x.qty),
            lambda s: {'t': CASE WHEN list_contains(s.held, x.pid) THEN 0 ELSE 1 END, 'f': s.free, 'i': s.id})) AS best
    ) c
),
placed AS (
    SELECT pid AS product_id, loc AS location_id, first(site_id) AS site_id, sum(qty) AS units
    FROM walk WHERE loc IS NOT NULL GROUP BY 1, 2
), existing AS (
    SELECT product_id, location_id, arg_min(site_id, inventory_id) AS site_id, sum(quantity) AS quantity
    FROM stock_balances GROUP BY 1, 2
), stock_after AS (
    SELECT e.site_id, e.product_id, e.quantity + COALESCE(p.units, 0) AS quantity
    FROM existing e LEFT JOIN placed p ON p.product_id = e.product_id AND p.location_id = e.location_id
    UNION ALL
    SELECT p.site_id, p.product_id, p.units FROM placed p
    WHERE NOT EXISTS (SELECT 1 FROM stock_balances s WHERE s.product_id = p.product_id AND s.location_id = p.location_id)
),
bad AS (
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
), ostart AS (
    SELECT site_id, list({'p': product_id, 'a': a, 'n': n, 'low': low}) AS state
    FROM (SELECT site_id, product_id, sum(quantity) AS a, count(*) AS n, min(quantity) AS low
          FROM stock_after GROUP BY 1, 2)
    GROUP BY 1
),
owalk AS (
    SELECT g.site_id, CAST(0 AS BIGINT) AS k, COALESCE(s.state, []) AS state, CAST(NULL AS BIGINT) AS order_id,
        CAST(NULL AS VARCHAR) AS outcome
    FROM (SELECT DISTINCT site_id FROM work) g LEFT JOIN ostart s ON s.site_id = g.site_id
    UNION ALL
    SELECT w.site_id, w.k + 1,
        CASE WHEN v.outcome = 'COMPLETED' THEN list_transform(w.state, lambda s: {'p': s.p, 'a': s.a - COALESCE(list_sum(list_transform(list_filter(x.need, lambda d: d.p = s.p), lambda d: d.q)), 0), 'n': s.n, 'low': s.low}) ELSE w.state END,
        x.order_id, v.outcome
    FROM owalk w JOIN work x ON x.site_id = w.site_id AND x.k = w.k + 1,
    LATERAL (SELECT CASE WHEN COALESCE(list_bool_and(list_transform(x.need, lambda d: d.q <= COALESCE(list_sum(list_transform(list_filter(w.state, lambda s: s.p = d.p), lambda s: s.a)), 0))), true) THEN 'COMPLETED' ELSE 'FAILED' END AS outcome) v
),
order_outcomes AS (
    SELECT o.order_id, o.site_id,
        CASE WHEN o.status <> 'RECEIVED' THEN 'SKIPPED' WHEN COALESCE(b.bad, false) THEN 'ERROR'
             ELSE w.outcome END AS outcome,
        COALESCE(b.bad, false) AS bad_quantity
    FROM customer_orders o LEFT JOIN bad b ON b.order_id = o.order_id LEFT JOIN owalk w ON w.order_id = o.order_id
)
SELECT order_id, site_id, outcome FROM order_outcomes
