-- Putaway in run order per (site, storage type): one recursive step per line, location state in a list.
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
    FROM checked WHERE ok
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
)
SELECT c.file_name, c.line_no, c.site_id,
    CAST(CASE WHEN NOT c.ok THEN 1 WHEN w.loc IS NULL THEN 2 ELSE 0 END AS INTEGER) AS code, w.loc AS location_id
FROM checked c LEFT JOIN walk w ON w.file_name = c.file_name AND w.line_no = c.line_no
