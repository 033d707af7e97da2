-- The first 1000 customer orders by id.
SELECT order_id, site_id, customer_name, order_date, status FROM customer_orders ORDER BY order_id LIMIT 1000
