-- Key values carried by more than one row.
SELECT 'products' AS table_name, 'product_id' AS key_name, CAST(product_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM products GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'storage_locations', 'location_id', CAST(location_id AS VARCHAR), count(*) FROM storage_locations GROUP BY location_id HAVING count(*) > 1
UNION ALL SELECT 'stock_balances', 'inventory_id', CAST(inventory_id AS VARCHAR), count(*) FROM stock_balances GROUP BY inventory_id HAVING count(*) > 1
UNION ALL SELECT 'receipts', 'receipt_id', CAST(receipt_id AS VARCHAR), count(*) FROM receipts GROUP BY receipt_id HAVING count(*) > 1
UNION ALL SELECT 'receipt_lines', 'receipt_line_id', CAST(receipt_line_id AS VARCHAR), count(*) FROM receipt_lines GROUP BY receipt_line_id HAVING count(*) > 1
UNION ALL SELECT 'customer_orders', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM customer_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_lines', 'order_line_id', CAST(order_line_id AS VARCHAR), count(*) FROM order_lines GROUP BY order_line_id HAVING count(*) > 1
UNION ALL SELECT 'event_log', 'event_id', CAST(event_id AS VARCHAR), count(*) FROM event_log GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'storage_locations', 'site_id,location_code', CAST(site_id AS VARCHAR) || '|' || COALESCE(location_code, ''), count(*) FROM storage_locations GROUP BY site_id, location_code HAVING count(*) > 1
UNION ALL SELECT 'stock_balances', 'product_id,location_id', CAST(product_id AS VARCHAR) || '|' || CAST(location_id AS VARCHAR), count(*) FROM stock_balances GROUP BY product_id, location_id HAVING count(*) > 1
