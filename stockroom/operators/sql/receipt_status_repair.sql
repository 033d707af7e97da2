WITH last AS (
    SELECT reference_id AS receipt_id,
           max(event_id) FILTER (event_type IN ('RECEIPT_PROCESSED', 'RECEIPT_FAILED', 'RECEIPT_ERROR')) AS closing_event_id
    FROM event_log
    WHERE reference_type = 'RECEIPT' AND reference_id IS NOT NULL
    GROUP BY reference_id
), judged AS (
    SELECT receipt_id, site_id, status,
           CASE WHEN event_type IS NULL THEN 'RECEIVED' WHEN event_type = 'RECEIPT_PROCESSED' THEN 'PROCESSED' ELSE 'FAILED' END
               AS expected_status,
           event_type AS closing_event, closing_event_id
    FROM receipts
    JOIN last USING (receipt_id)
    LEFT JOIN (SELECT DISTINCT event_id, event_type FROM event_log) closing ON closing.event_id = closing_event_id
)
SELECT * FROM judged WHERE status IS DISTINCT FROM expected_status
