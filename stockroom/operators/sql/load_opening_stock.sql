-- Opening stock charged to empty locations: per location the loaded rows, their units and whether capacity is passed.
WITH s AS (
    SELECT s.*, min(inventory_id) OVER (PARTITION BY product_id, location_id) AS first_id FROM stock_balances s
), loaded AS (
    SELECT * FROM s
    WHERE product_id IN (SELECT product_id FROM products) AND location_id IN (SELECT location_id FROM storage_locations)
      AND quantity >= 0 AND inventory_id = first_id
), per AS (SELECT location_id, count(*) AS n, sum(quantity) AS u FROM loaded GROUP BY 1)
SELECT l.location_id, l.site_id, CAST(COALESCE(per.n, 0) AS BIGINT) AS loaded_rows,
    CAST(COALESCE(per.u, 0) AS BIGINT) AS used_capacity, COALESCE(per.u, 0) > l.capacity AS over_capacity
FROM storage_locations l LEFT JOIN per ON per.location_id = l.location_id
