-- FAILED orders ranked newest first, one row per matching ORDER event (or one row without).
WITH f AS (
    SELECT *, row_number() OVER (ORDER BY order_date DESC, order_id DESC) AS rank
    FROM customer_orders WHERE status = 'FAILED'
), e AS (
    SELECT DISTINCT ON (event_id) event_id, reference_id, message FROM event_log
    WHERE event_type = 'ORDER' AND reference_type = 'ORDER'
)
SELECT f.order_id, e.event_id, f.site_id, f.customer_name, f.order_date, CAST(f.rank AS BIGINT) AS rank,
    e.message AS failure_reason
FROM f LEFT JOIN e ON e.reference_id = f.order_id
