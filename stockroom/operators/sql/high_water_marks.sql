-- Per site, the largest receipt and event ids, 0 when none.
WITH sites AS (SELECT site_id FROM receipts UNION SELECT site_id FROM event_log)
SELECT s.site_id,
    COALESCE((SELECT max(receipt_id) FROM receipts r WHERE r.site_id = s.site_id), 0) AS max_receipt_id,
    COALESCE((SELECT max(event_id) FROM event_log e WHERE e.site_id = s.site_id), 0) AS max_event_id
FROM sites s
