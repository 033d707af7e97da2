-- The location state file's rows: capacity, use and held product ids ascending joined by '|', or NONE.
WITH pairs AS (SELECT DISTINCT location_id, product_id FROM stock_balances),
h AS (SELECT location_id, string_agg(CAST(product_id AS VARCHAR), '|' ORDER BY product_id) AS ids FROM pairs GROUP BY 1)
SELECT l.location_id, l.location_code, l.is_refrigerated, l.capacity, l.used_capacity, COALESCE(h.ids, 'NONE') AS product_ids
FROM storage_locations l LEFT JOIN h ON h.location_id = l.location_id
