-- For each open order line alone, the positive stock rows taken fullest first until the need is met.
WITH req AS (
    SELECT ol.* FROM order_lines ol JOIN customer_orders o ON o.order_id = ol.order_id
    WHERE o.status = 'RECEIVED' AND ol.quantity > 0
), src AS (
    SELECT *, row_number() OVER w AS seq,
        COALESCE(sum(quantity) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM stock_balances WHERE quantity > 0
    WINDOW w AS (PARTITION BY site_id, product_id ORDER BY quantity DESC, location_id, inventory_id)
)
SELECT r.order_line_id, s.inventory_id, r.site_id, r.product_id, s.location_id, CAST(s.seq AS INTEGER) AS seq,
    least(s.quantity, r.quantity - s.before) AS take
FROM req r JOIN src s ON s.site_id = r.site_id AND s.product_id = r.product_id AND s.before < r.quantity
