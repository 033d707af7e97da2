-- Per site and storage type: locations, capacity, use, free space and fill ratio.
SELECT site_id, CASE WHEN is_refrigerated = 'Y' THEN 'REFRIGERATED' ELSE 'DRY' END AS storage_type,
    CAST(count(*) AS BIGINT) AS n_locations, CAST(sum(capacity) AS BIGINT) AS capacity,
    CAST(sum(used_capacity) AS BIGINT) AS used, CAST(sum(greatest(capacity - used_capacity, 0)) AS BIGINT) AS free,
    CASE WHEN sum(capacity) <> 0 THEN CAST(sum(used_capacity) AS DOUBLE) / sum(capacity) END AS fill_ratio
FROM storage_locations GROUP BY 1, 2
