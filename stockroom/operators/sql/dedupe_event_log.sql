-- One row per event id with its copy count; late when its time is before the latest time of the site's smaller ids.
WITH once AS (
    SELECT event_id, first(site_id) AS site_id, first(event_time) AS event_time, first(event_type) AS event_type,
        first(reference_type) AS reference_type, first(reference_id) AS reference_id, first(message) AS message,
        CAST(count(*) AS BIGINT) AS copies
    FROM event_log GROUP BY event_id
)
SELECT *, COALESCE(event_time < max(event_time) OVER (PARTITION BY site_id ORDER BY event_id
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
FROM once
