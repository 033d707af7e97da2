-- ACCEPTED unless the header or any line breaks the order tables' constraints.
WITH l AS (
    SELECT ol.order_id, count(*) AS n,
        bool_or(ol.quantity IS NULL OR ol.quantity <= 0 OR p.product_id IS NULL) AS bad
    FROM order_lines ol LEFT JOIN products p ON p.product_id = ol.product_id
    WHERE ol.order_id IN (SELECT order_id FROM customer_orders)
    GROUP BY 1
)
SELECT o.order_id, o.site_id,
    CASE WHEN o.customer_name IS NULL OR o.customer_name = '' OR length(o.customer_name) > 100
              OR o.status IS NULL OR o.status NOT IN ('RECEIVED', 'UNDER_PROCEDURE', 'COMPLETED', 'FAILED')
              OR COALESCE(l.bad, false) THEN 'REJECTED' ELSE 'ACCEPTED' END AS verdict,
    CAST(COALESCE(l.n, 0) AS BIGINT) AS n_lines
FROM customer_orders o LEFT JOIN l ON l.order_id = o.order_id
