-- Location feed rows with a non-blank id, cleaned of CR and edge white space, numbers typed, numbered per file.
WITH c AS (
    SELECT file_name, row_no, site_id,
        regexp_replace(replace(location_id, chr(13), ''), '^\s+|\s+$', '', 'g') AS lid,
        regexp_replace(replace(location_code, chr(13), ''), '^\s+|\s+$', '', 'g') AS location_code,
        regexp_replace(replace(zone, chr(13), ''), '^\s+|\s+$', '', 'g') AS zone,
        regexp_replace(replace(is_refrigerated, chr(13), ''), '^\s+|\s+$', '', 'g') AS is_refrigerated,
        regexp_replace(replace(capacity, chr(13), ''), '^\s+|\s+$', '', 'g') AS cap,
        regexp_replace(replace(used_capacity, chr(13), ''), '^\s+|\s+$', '', 'g') AS used
    FROM location_updates
)
SELECT file_name, row_no, CAST(row_number() OVER (PARTITION BY file_name ORDER BY row_no) AS BIGINT) AS file_order, site_id,
    CASE WHEN regexp_matches(lid, '^[+-]?[0-9]+$') THEN TRY_CAST(lid AS BIGINT) END AS location_id,
    location_code, zone, is_refrigerated,
    CASE WHEN regexp_matches(cap, '^[+-]?[0-9]+$') THEN TRY_CAST(cap AS BIGINT) END AS capacity,
    CASE WHEN regexp_matches(used, '^[+-]?[0-9]+$') THEN TRY_CAST(used AS BIGINT) END AS used_capacity
FROM c WHERE lid IS NOT NULL AND lid <> ''
