SELECT site_id, date_trunc('hour', event_time)::TIMESTAMP AS hour,
       count(*) FILTER (event_type = 'PRODUCT_STORED') AS lines_stored,
       count(*) FILTER (event_type = 'RECEIPT_LINE_SKIPPED') AS lines_skipped,
       count(*) FILTER (event_type = 'RECEIPT_PROCESSED') AS receipts_processed,
       count(*) FILTER (event_type IN ('RECEIPT_FAILED', 'RECEIPT_ERROR')) AS receipts_failed,
       count(*) FILTER (event_type = 'ERROR') AS order_errors
FROM (SELECT DISTINCT ON (event_id) * FROM event_log)
WHERE event_type IN ('PRODUCT_STORED', 'RECEIPT_LINE_SKIPPED', 'RECEIPT_PROCESSED', 'RECEIPT_FAILED', 'RECEIPT_ERROR', 'ERROR')
GROUP BY ALL
