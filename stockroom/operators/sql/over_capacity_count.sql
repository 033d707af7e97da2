-- Per site, locations whose use exceeds capacity.
SELECT site_id, CAST(count(*) FILTER (WHERE used_capacity > capacity) AS BIGINT) AS n_over
FROM storage_locations GROUP BY site_id
