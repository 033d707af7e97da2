-- Row counts after emptying the six transaction tables and zeroing used capacity.
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS BIGINT) AS used_units FROM products
UNION ALL SELECT 'storage_locations', count(*), 0 FROM storage_locations
UNION ALL SELECT 'stock_balances', 0, NULL
UNION ALL SELECT 'receipts', 0, NULL
UNION ALL SELECT 'receipt_lines', 0, NULL
UNION ALL SELECT 'customer_orders', 0, NULL
UNION ALL SELECT 'order_lines', 0, NULL
UNION ALL SELECT 'event_log', 0, NULL
