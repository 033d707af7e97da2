-- New receipt ids for deliveries: the largest existing id plus the position by (received_at, file_name).
WITH dels AS (SELECT file_name, first(site_id) AS site_id, min(received_at) AS received_at FROM delivery_lines GROUP BY file_name)
SELECT file_name, site_id,
    CAST(COALESCE((SELECT max(receipt_id) FROM receipts), 0) + row_number() OVER (ORDER BY received_at, file_name) AS BIGINT) AS receipt_id
FROM dels
