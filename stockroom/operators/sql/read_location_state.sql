-- The location state file read back: the held product ids as a list, empty for none.
WITH pairs AS (SELECT DISTINCT location_id, product_id FROM stock_balances),
h AS (SELECT location_id, list(product_id ORDER BY product_id) AS ids FROM pairs GROUP BY 1)
SELECT l.location_id, l.location_code, l.is_refrigerated, l.capacity, l.used_capacity,
    COALESCE(h.ids, CAST([] AS BIGINT[])) AS product_ids
FROM storage_locations l LEFT JOIN h ON h.location_id = l.location_id
