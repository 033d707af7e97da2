-- For each open order line alone: positive stock available, whether it fills the line, units missing.
WITH req AS (
    SELECT ol.* FROM order_lines ol JOIN customer_orders o ON o.order_id = ol.order_id
    WHERE o.status = 'RECEIVED' AND ol.quantity > 0
), t AS (
    SELECT site_id, product_id, CAST(sum(quantity) AS BIGINT) AS avail FROM stock_balances WHERE quantity > 0 GROUP BY 1, 2
)
SELECT r.order_line_id, r.site_id, r.product_id, r.quantity AS needed, COALESCE(t.avail, 0) AS available,
    COALESCE(t.avail, 0) >= r.quantity AS can_fill, greatest(r.quantity - COALESCE(t.avail, 0), 0) AS missing
FROM req r LEFT JOIN t ON t.site_id = r.site_id AND t.product_id = r.product_id
