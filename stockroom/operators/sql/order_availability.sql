-- Per order and product: needed (non-null quantities summed) against the site's stock; each order alone.
WITH need AS (
    SELECT ol.order_id, ol.product_id, o.site_id, CAST(COALESCE(sum(ol.quantity), 0) AS BIGINT) AS needed
    FROM order_lines ol JOIN customer_orders o ON o.order_id = ol.order_id GROUP BY 1, 2, 3
), t AS (SELECT site_id, product_id, CAST(sum(quantity) AS BIGINT) AS avail FROM stock_balances GROUP BY 1, 2),
j AS (
    SELECT n.*, COALESCE(t.avail, 0) AS available, n.needed > COALESCE(t.avail, 0) AS short
    FROM need n LEFT JOIN t ON t.site_id = n.site_id AND t.product_id = n.product_id
)
SELECT order_id, product_id, site_id, needed, available, short, bool_or(short) OVER (PARTITION BY order_id) AS order_short
FROM j
