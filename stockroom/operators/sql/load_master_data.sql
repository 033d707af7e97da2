-- Every product and location row LOADED or REJECTED under the table constraints (empty text counts as null).
SELECT 'PRODUCT' AS kind, product_id AS id,
    CASE WHEN NULLIF(product_name, '') IS NOT NULL AND length(product_name) <= 100
              AND COALESCE(requires_refrigeration IN ('Y', 'N'), false)
              AND (NULLIF(unit_of_measure, '') IS NULL OR length(unit_of_measure) <= 20)
         THEN 'LOADED' ELSE 'REJECTED' END AS action
FROM products
UNION ALL
SELECT 'LOCATION', location_id,
    CASE WHEN NULLIF(location_code, '') IS NOT NULL AND length(location_code) <= 30
              AND NULLIF(zone, '') IS NOT NULL AND length(zone) <= 30
              AND COALESCE(is_refrigerated IN ('Y', 'N'), false)
              AND used_capacity >= 0 AND used_capacity <= capacity
              AND location_id = min(location_id) OVER (PARTITION BY site_id, location_code)
         THEN 'LOADED' ELSE 'REJECTED' END
FROM storage_locations
