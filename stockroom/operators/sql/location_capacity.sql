-- Each location's capacity, use and free space (negative when over-full).
SELECT location_id, site_id, location_code, zone,
    CASE WHEN is_refrigerated = 'Y' THEN 'REFRIGERATED' ELSE 'DRY' END AS storage_type,
    capacity, used_capacity, capacity - used_capacity AS free_capacity
FROM storage_locations
