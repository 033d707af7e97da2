-- Per site, receipts whose status is exactly FAILED.
SELECT site_id, CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS n_failed FROM receipts GROUP BY site_id
