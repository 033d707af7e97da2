-- Deliveries that landed more than 24 hours after delivery, with whole hours of delay.
WITH f AS (
    SELECT file_name, first(site_id) AS site_id, min(delivered_at) AS delivered_at, min(received_at) AS received_at,
        CAST(count(DISTINCT line_no) AS BIGINT) AS n_lines
    FROM delivery_lines GROUP BY file_name
)
SELECT file_name, site_id, delivered_at, received_at,
    CAST(floor(epoch_us(received_at - delivered_at) / 3600000000.0) AS BIGINT) AS delay_hours, n_lines
FROM f WHERE epoch_us(received_at - delivered_at) > 24 * 3600000000
