-- Per site and product: open demand, orders, stock on hand and the gap.
WITH req AS (
    SELECT ol.* FROM order_lines ol JOIN customer_orders o ON o.order_id = ol.order_id
    WHERE o.status = 'RECEIVED' AND ol.quantity > 0
), d AS (
    SELECT site_id, product_id, CAST(sum(quantity) AS BIGINT) AS open_demand, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders
    FROM req GROUP BY 1, 2
), h AS (SELECT site_id, product_id, CAST(sum(quantity) AS BIGINT) AS on_hand FROM stock_balances GROUP BY 1, 2)
SELECT d.site_id, d.product_id, d.open_demand, d.n_orders, COALESCE(h.on_hand, 0) AS on_hand,
    greatest(d.open_demand - COALESCE(h.on_hand, 0), 0) AS gap
FROM d LEFT JOIN h ON h.site_id = d.site_id AND h.product_id = d.product_id
