-- Recorded use against the stock held per location.
WITH h AS (SELECT location_id, CAST(sum(quantity) AS BIGINT) AS units FROM stock_balances GROUP BY location_id)
SELECT l.location_id, l.site_id, l.used_capacity, COALESCE(h.units, 0) AS stock_units,
    l.used_capacity - COALESCE(h.units, 0) AS drift,
    CASE WHEN l.used_capacity - COALESCE(h.units, 0) = 0 THEN 'OK'
         WHEN l.used_capacity - COALESCE(h.units, 0) > 0 THEN 'OVER_RECORDED' ELSE 'UNDER_RECORDED' END AS status
FROM storage_locations l LEFT JOIN h ON h.location_id = l.location_id
