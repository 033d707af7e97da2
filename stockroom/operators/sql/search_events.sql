-- Events whose type equals 'stock' or whose message contains it, ignoring case; newest first.
WITH log AS (SELECT DISTINCT ON (event_id) * FROM event_log),
m AS (SELECT * FROM log WHERE upper(event_type) = 'STOCK' OR upper(message) LIKE '%STOCK%')
SELECT event_id, CAST(row_number() OVER (ORDER BY event_time DESC, event_id DESC) AS BIGINT) AS rank,
    upper(strftime(event_time, '%d-%b-%y %H:%M:%S')) AS shown_time, event_type, reference_type, reference_id, message
FROM m
