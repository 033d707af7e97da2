-- Per site: events after the previous receipt's last event that are skips or belong to the newest receipt.
WITH log AS (SELECT DISTINCT ON (event_id) * FROM event_log),
r AS (SELECT site_id, max(receipt_id) AS rid FROM receipts GROUP BY 1),
s AS (
    SELECT r.site_id, r.rid, min(l.event_id) AS start FROM r JOIN log l
      ON l.site_id = r.site_id AND l.reference_type = 'RECEIPT' AND l.reference_id = r.rid
    GROUP BY 1, 2
),
b AS (
    SELECT s.*, COALESCE((SELECT max(l.event_id) FROM log l WHERE l.site_id = s.site_id AND l.reference_type = 'RECEIPT'
                          AND l.event_id < s.start), 0) AS prev
    FROM s
)
SELECT l.site_id, l.event_id, l.event_type, l.reference_id, l.message
FROM log l JOIN b ON b.site_id = l.site_id
WHERE l.event_id > b.prev
  AND (l.event_type = 'RECEIPT_LINE_SKIPPED' OR (l.reference_type = 'RECEIPT' AND l.reference_id = b.rid))
