-- Y when the site's total stock of the product covers the order line.
WITH t AS (SELECT site_id, product_id, CAST(sum(quantity) AS BIGINT) AS avail FROM stock_balances GROUP BY 1, 2)
SELECT ol.order_line_id, ol.site_id, ol.product_id, COALESCE(t.avail, 0) AS available,
    CASE WHEN ol.quantity IS NOT NULL AND COALESCE(t.avail, 0) >= ol.quantity THEN 'Y' ELSE 'N' END AS sufficient
FROM order_lines ol LEFT JOIN t ON t.site_id = ol.site_id AND t.product_id = ol.product_id
