-- Per site, distinct ORDER events.
SELECT site_id, CAST(count(DISTINCT event_id) AS BIGINT) AS n_events FROM event_log
WHERE reference_type = 'ORDER' GROUP BY site_id
