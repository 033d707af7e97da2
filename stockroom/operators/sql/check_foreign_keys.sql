-- Child rows whose non-null reference matches no parent.
SELECT 'stock_balances.product_id' AS fk_name, inventory_id AS child_id, product_id AS missing_value FROM stock_balances
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'stock_balances.location_id', inventory_id, location_id FROM stock_balances
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM storage_locations)
UNION ALL SELECT 'receipt_lines.receipt_id', receipt_line_id, receipt_id FROM receipt_lines
WHERE receipt_id IS NOT NULL AND receipt_id NOT IN (SELECT receipt_id FROM receipts)
UNION ALL SELECT 'receipt_lines.product_id', receipt_line_id, product_id FROM receipt_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'order_lines.order_id', order_line_id, order_id FROM order_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM customer_orders)
UNION ALL SELECT 'order_lines.product_id', order_line_id, product_id FROM order_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
