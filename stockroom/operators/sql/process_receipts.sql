-- Stored RECEIVED receipts processed per site in id order, line by line: location state carried in a list,
-- the state at the receipt's start kept so an unknown product or non-positive quantity can undo the receipt.
WITH RECURSIVE work AS (
    SELECT rl.receipt_line_id, rl.receipt_id, r.site_id, rl.product_id AS pid, rl.quantity AS qty,
        p.requires_refrigeration AS flag, (p.product_id IS NULL OR rl.quantity <= 0) AS bad,
        row_number() OVER (PARTITION BY r.site_id ORDER BY rl.receipt_id, rl.receipt_line_id) AS k
    FROM receipt_lines rl JOIN receipts r ON r.receipt_id = rl.receipt_id AND r.status = 'RECEIVED'
    LEFT JOIN products p ON p.product_id = rl.product_id
), held AS (
    SELECT location_id, list(DISTINCT product_id) AS products FROM stock_balances GROUP BY 1
), start AS (
    SELECT l.site_id,
        list({'id': l.location_id, 'flag': l.is_refrigerated, 'free': l.capacity - l.used_capacity,
              'held': COALESCE(h.products, [])}) AS state
    FROM storage_locations l LEFT JOIN held h ON h.location_id = l.location_id
    GROUP BY 1
), walk AS (
    SELECT g.site_id, CAST(0 AS BIGINT) AS k, COALESCE(s.state, []) AS state, COALESCE(s.state, []) AS at_start,
        CAST(NULL AS BIGINT) AS receipt_id, 'PROCESSED' AS rstatus, CAST(NULL AS BIGINT) AS loc,
        CAST(NULL AS BIGINT) AS receipt_line_id
    FROM (SELECT DISTINCT site_id FROM work) g LEFT JOIN start s ON s.site_id = g.site_id
    UNION ALL
    SELECT w.site_id, w.k + 1,
        CASE WHEN n.status_in <> 'PROCESSED' THEN n.base
             WHEN x.bad THEN n.opening
             WHEN c.loc IS NULL THEN n.base
             ELSE list_transform(n.base, lambda s: CASE WHEN s.id = c.loc
                  THEN {'id': s.id, 'flag': s.flag, 'free': s.free - x.qty, 'held': list_append(s.held, x.pid)}
                  ELSE s END) END,
        n.opening,
        x.receipt_id,
        CASE WHEN n.status_in <> 'PROCESSED' THEN n.status_in WHEN x.bad THEN 'ERROR'
             WHEN c.loc IS NULL THEN 'FAILED' ELSE 'PROCESSED' END,
        CASE WHEN n.status_in = 'PROCESSED' AND NOT x.bad THEN c.loc END,
        x.receipt_line_id
    FROM walk w JOIN work x ON x.site_id = w.site_id AND x.k = w.k + 1,
    LATERAL (
        SELECT CASE WHEN w.receipt_id IS DISTINCT FROM x.receipt_id THEN w.state ELSE w.at_start END AS opening,
            w.state AS base,
            CASE WHEN w.receipt_id IS DISTINCT FROM x.receipt_id THEN 'PROCESSED' ELSE w.rstatus END AS status_in
    ) n,
    LATERAL (
        SELECT list_min(list_transform(
            list_filter(n.base, lambda s: s.flag = x.flag AND s.free >= x.qty),
            lambda s: {'t': CASE WHEN list_contains(s.held, x.pid) THEN 0 ELSE 1 END, 'f': s.free, 'i': s.id})).i AS loc
    ) c
), final AS (
    SELECT receipt_id, arg_max(rstatus, k) AS receipt_status FROM walk WHERE receipt_id IS NOT NULL GROUP BY 1
)
SELECT w.receipt_line_id, w.receipt_id, w.site_id, f.receipt_status,
    CASE WHEN f.receipt_status = 'ERROR' THEN NULL ELSE w.loc END AS location_id
FROM walk w JOIN final f ON f.receipt_id = w.receipt_id
WHERE w.receipt_line_id IS NOT NULL
