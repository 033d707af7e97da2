-- Per site, RECEIVED receipts with their lines, units and the oldest age in whole days at 2026-07-01.
WITH w AS (SELECT receipt_id, site_id, receipt_date FROM receipts WHERE status = 'RECEIVED'),
per AS (SELECT receipt_id, count(*) AS n, sum(quantity) AS u FROM receipt_lines GROUP BY 1)
SELECT w.site_id, CAST(count(*) AS BIGINT) AS n_receipts, CAST(COALESCE(sum(per.n), 0) AS BIGINT) AS n_lines,
    CAST(COALESCE(sum(per.u), 0) AS BIGINT) AS units, min(w.receipt_date) AS oldest,
    CAST(floor(epoch_us(TIMESTAMP '2026-07-01 00:00:00' - min(w.receipt_date)) / 86400000000.0) AS BIGINT) AS oldest_age_days
FROM w LEFT JOIN per ON per.receipt_id = w.receipt_id GROUP BY w.site_id
