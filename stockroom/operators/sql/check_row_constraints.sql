-- Every row's NOT NULL, length and CHECK violations in the eight tables; empty text counts as null.
SELECT DISTINCT * FROM (
    SELECT 'products' AS table_name, product_id AS row_id, 'NOT_NULL:product_id' AS violation FROM products WHERE product_id IS NULL
    UNION ALL SELECT 'products' AS table_name, product_id AS row_id, 'NOT_NULL:product_name' AS violation FROM products WHERE NULLIF(product_name, '') IS NULL
    UNION ALL SELECT 'products', product_id, 'TOO_LONG:product_name' FROM products WHERE length(NULLIF(product_name, '')) > 100
    UNION ALL SELECT 'products' AS table_name, product_id AS row_id, 'NOT_NULL:requires_refrigeration' AS violation FROM products WHERE NULLIF(requires_refrigeration, '') IS NULL
    UNION ALL SELECT 'products', product_id, 'TOO_LONG:requires_refrigeration' FROM products WHERE length(NULLIF(requires_refrigeration, '')) > 1
    UNION ALL SELECT 'products', product_id, 'CHECK:requires_refrigeration' FROM products WHERE NOT (NULLIF(requires_refrigeration, '') IN ('Y', 'N'))
    UNION ALL SELECT 'products', product_id, 'TOO_LONG:unit_of_measure' FROM products WHERE length(NULLIF(unit_of_measure, '')) > 20
    UNION ALL SELECT 'storage_locations' AS table_name, location_id AS row_id, 'NOT_NULL:location_id' AS violation FROM storage_locations WHERE location_id IS NULL
    UNION ALL SELECT 'storage_locations' AS table_name, location_id AS row_id, 'NOT_NULL:site_id' AS violation FROM storage_locations WHERE site_id IS NULL
    UNION ALL SELECT 'storage_locations' AS table_name, location_id AS row_id, 'NOT_NULL:location_code' AS violation FROM storage_locations WHERE NULLIF(location_code, '') IS NULL
    UNION ALL SELECT 'storage_locations', location_id, 'TOO_LONG:location_code' FROM storage_locations WHERE length(NULLIF(location_code, '')) > 30
    UNION ALL SELECT 'storage_locations' AS table_name, location_id AS row_id, 'NOT_NULL:zone' AS violation FROM storage_locations WHERE NULLIF(zone, '') IS NULL
    UNION ALL SELECT 'storage_locations', location_id, 'TOO_LONG:zone' FROM storage_locations WHERE length(NULLIF(zone, '')) > 30
    UNION ALL SELECT 'storage_locations' AS table_name, location_id AS row_id, 'NOT_NULL:is_refrigerated' AS violation FROM storage_locations WHERE NULLIF(is_refrigerated, '') IS NULL
    UNION ALL SELECT 'storage_locations', location_id, 'TOO_LONG:is_refrigerated' FROM storage_locations WHERE length(NULLIF(is_refrigerated, '')) > 1
    UNION ALL SELECT 'storage_locations', location_id, 'CHECK:is_refrigerated' FROM storage_locations WHERE NOT (NULLIF(is_refrigerated, '') IN ('Y', 'N'))
    UNION ALL SELECT 'storage_locations' AS table_name, location_id AS row_id, 'NOT_NULL:capacity' AS violation FROM storage_locations WHERE capacity IS NULL
    UNION ALL SELECT 'storage_locations' AS table_name, location_id AS row_id, 'NOT_NULL:used_capacity' AS violation FROM storage_locations WHERE used_capacity IS NULL
    UNION ALL SELECT 'storage_locations', location_id, 'CHECK:used_capacity' FROM storage_locations WHERE NOT (used_capacity >= 0 AND used_capacity <= capacity)
    UNION ALL SELECT 'stock_balances' AS table_name, inventory_id AS row_id, 'NOT_NULL:inventory_id' AS violation FROM stock_balances WHERE inventory_id IS NULL
    UNION ALL SELECT 'stock_balances' AS table_name, inventory_id AS row_id, 'NOT_NULL:site_id' AS violation FROM stock_balances WHERE site_id IS NULL
    UNION ALL SELECT 'stock_balances' AS table_name, inventory_id AS row_id, 'NOT_NULL:product_id' AS violation FROM stock_balances WHERE product_id IS NULL
    UNION ALL SELECT 'stock_balances' AS table_name, inventory_id AS row_id, 'NOT_NULL:location_id' AS violation FROM stock_balances WHERE location_id IS NULL
    UNION ALL SELECT 'stock_balances' AS table_name, inventory_id AS row_id, 'NOT_NULL:quantity' AS violation FROM stock_balances WHERE quantity IS NULL
    UNION ALL SELECT 'stock_balances', inventory_id, 'CHECK:quantity' FROM stock_balances WHERE NOT (quantity >= 0)
    UNION ALL SELECT 'receipts' AS table_name, receipt_id AS row_id, 'NOT_NULL:receipt_id' AS violation FROM receipts WHERE receipt_id IS NULL
    UNION ALL SELECT 'receipts' AS table_name, receipt_id AS row_id, 'NOT_NULL:site_id' AS violation FROM receipts WHERE site_id IS NULL
    UNION ALL SELECT 'receipts' AS table_name, receipt_id AS row_id, 'NOT_NULL:supplier_name' AS violation FROM receipts WHERE NULLIF(supplier_name, '') IS NULL
    UNION ALL SELECT 'receipts', receipt_id, 'TOO_LONG:supplier_name' FROM receipts WHERE length(NULLIF(supplier_name, '')) > 100
    UNION ALL SELECT 'receipts' AS table_name, receipt_id AS row_id, 'NOT_NULL:receipt_date' AS violation FROM receipts WHERE receipt_date IS NULL
    UNION ALL SELECT 'receipts' AS table_name, receipt_id AS row_id, 'NOT_NULL:status' AS violation FROM receipts WHERE NULLIF(status, '') IS NULL
    UNION ALL SELECT 'receipts', receipt_id, 'TOO_LONG:status' FROM receipts WHERE length(NULLIF(status, '')) > 20
    UNION ALL SELECT 'receipts', receipt_id, 'CHECK:status' FROM receipts WHERE NOT (NULLIF(status, '') IN ('RECEIVED', 'PROCESSED', 'FAILED', 'NEW', 'PENDING'))
    UNION ALL SELECT 'receipt_lines' AS table_name, receipt_line_id AS row_id, 'NOT_NULL:receipt_line_id' AS violation FROM receipt_lines WHERE receipt_line_id IS NULL
    UNION ALL SELECT 'receipt_lines' AS table_name, receipt_line_id AS row_id, 'NOT_NULL:receipt_id' AS violation FROM receipt_lines WHERE receipt_id IS NULL
    UNION ALL SELECT 'receipt_lines' AS table_name, receipt_line_id AS row_id, 'NOT_NULL:site_id' AS violation FROM receipt_lines WHERE site_id IS NULL
    UNION ALL SELECT 'receipt_lines' AS table_name, receipt_line_id AS row_id, 'NOT_NULL:product_id' AS violation FROM receipt_lines WHERE product_id IS NULL
    UNION ALL SELECT 'receipt_lines' AS table_name, receipt_line_id AS row_id, 'NOT_NULL:quantity' AS violation FROM receipt_lines WHERE quantity IS NULL
    UNION ALL SELECT 'receipt_lines', receipt_line_id, 'CHECK:quantity' FROM receipt_lines WHERE NOT (quantity > 0)
    UNION ALL SELECT 'customer_orders' AS table_name, order_id AS row_id, 'NOT_NULL:order_id' AS violation FROM customer_orders WHERE order_id IS NULL
    UNION ALL SELECT 'customer_orders' AS table_name, order_id AS row_id, 'NOT_NULL:site_id' AS violation FROM customer_orders WHERE site_id IS NULL
    UNION ALL SELECT 'customer_orders' AS table_name, order_id AS row_id, 'NOT_NULL:customer_name' AS violation FROM customer_orders WHERE NULLIF(customer_name, '') IS NULL
    UNION ALL SELECT 'customer_orders', order_id, 'TOO_LONG:customer_name' FROM customer_orders WHERE length(NULLIF(customer_name, '')) > 100
    UNION ALL SELECT 'customer_orders' AS table_name, order_id AS row_id, 'NOT_NULL:order_date' AS violation FROM customer_orders WHERE order_date IS NULL
    UNION ALL SELECT 'customer_orders' AS table_name, order_id AS row_id, 'NOT_NULL:status' AS violation FROM customer_orders WHERE NULLIF(status, '') IS NULL
    UNION ALL SELECT 'customer_orders', order_id, 'TOO_LONG:status' FROM customer_orders WHERE length(NULLIF(status, '')) > 30
    UNION ALL SELECT 'customer_orders', order_id, 'CHECK:status' FROM customer_orders WHERE NOT (NULLIF(status, '') IN ('RECEIVED', 'UNDER_PROCEDURE', 'COMPLETED', 'FAILED'))
    UNION ALL SELECT 'order_lines' AS table_name, order_line_id AS row_id, 'NOT_NULL:order_line_id' AS violation FROM order_lines WHERE order_line_id IS NULL
    UNION ALL SELECT 'order_lines' AS table_name, order_line_id AS row_id, 'NOT_NULL:order_id' AS violation FROM order_lines WHERE order_id IS NULL
    UNION ALL SELECT 'order_lines' AS table_name, order_line_id AS row_id, 'NOT_NULL:site_id' AS violation FROM order_lines WHERE site_id IS NULL
    UNION ALL SELECT 'order_lines' AS table_name, order_line_id AS row_id, 'NOT_NULL:product_id' AS violation FROM order_lines WHERE product_id IS NULL
    UNION ALL SELECT 'order_lines' AS table_name, order_line_id AS row_id, 'NOT_NULL:quantity' AS violation FROM order_lines WHERE quantity IS NULL
    UNION ALL SELECT 'order_lines', order_line_id, 'CHECK:quantity' FROM order_lines WHERE NOT (quantity > 0)
    UNION ALL SELECT 'event_log' AS table_name, event_id AS row_id, 'NOT_NULL:event_id' AS violation FROM event_log WHERE event_id IS NULL
    UNION ALL SELECT 'event_log' AS table_name, event_id AS row_id, 'NOT_NULL:site_id' AS violation FROM event_log WHERE site_id IS NULL
    UNION ALL SELECT 'event_log' AS table_name, event_id AS row_id, 'NOT_NULL:event_time' AS violation FROM event_log WHERE event_time IS NULL
    UNION ALL SELECT 'event_log' AS table_name, event_id AS row_id, 'NOT_NULL:event_type' AS violation FROM event_log WHERE NULLIF(event_type, '') IS NULL
    UNION ALL SELECT 'event_log', event_id, 'TOO_LONG:event_type' FROM event_log WHERE length(NULLIF(event_type, '')) > 50
    UNION ALL SELECT 'event_log', event_id, 'TOO_LONG:reference_type' FROM event_log WHERE length(NULLIF(reference_type, '')) > 30
    UNION ALL SELECT 'event_log', event_id, 'TOO_LONG:message' FROM event_log WHERE length(NULLIF(message, '')) > 400
)
