-- Per site of the location, stock rows whose product flag differs from the location flag.
SELECT l.site_id, CAST(count(*) FILTER (WHERE p.requires_refrigeration <> l.is_refrigerated) AS BIGINT) AS n_wrong
FROM stock_balances s JOIN products p ON p.product_id = s.product_id
JOIN storage_locations l ON l.location_id = s.location_id
GROUP BY l.site_id
