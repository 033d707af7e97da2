WITH moved AS (
    SELECT r.site_id, product_id, strftime(receipt_date, '%Y-%m') AS month, quantity AS received, 0 AS shipped
    FROM receipt_lines l JOIN receipts r USING (receipt_id)
    WHERE status = 'PROCESSED' AND quantity > 0
    UNION ALL
    SELECT o.site_id, product_id, strftime(order_date, '%Y-%m'), 0, quantity
    FROM order_lines l JOIN customer_orders o USING (order_id)
    WHERE status = 'COMPLETED' AND quantity > 0
), monthly AS (
    SELECT site_id, product_id, month, sum(received)::BIGINT AS received, sum(shipped)::BIGINT AS shipped
    FROM moved GROUP BY ALL
)
SELECT *, received - shipped AS net,
       sum(received - shipped) OVER (PARTITION BY site_id, product_id ORDER BY month)::BIGINT AS net_to_date
FROM monthly
