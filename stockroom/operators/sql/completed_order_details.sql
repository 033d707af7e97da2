-- Lines of COMPLETED orders whose product exists.
SELECT ol.order_line_id, ol.order_id, ol.site_id, o.customer_name, o.order_date, ol.product_id, p.product_name,
    p.unit_of_measure, ol.quantity
FROM order_lines ol JOIN customer_orders o ON o.order_id = ol.order_id AND o.status = 'COMPLETED'
JOIN products p ON p.product_id = ol.product_id
