-- Action per kept row of the product feed (insert-only merge) and of the location feed (guarded upsert),
-- with the parsed id, null for INVALID rows.
WITH RECURSIVE prows AS (
    SELECT *,
        CASE WHEN regexp_matches(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
        (NULLIF(product_name, '') IS NOT NULL AND length(product_name) <= 100
         AND COALESCE(requires_refrigeration IN ('Y', 'N'), false)
         AND (NULLIF(unit_of_measure, '') IS NULL OR length(unit_of_measure) <= 20)) AS valid
    FROM product_updates
    WHERE product_id IS NOT NULL AND regexp_replace(product_id, '^\s+|\s+$', '', 'g') <> ''
), pranked AS (
    SELECT *, min(CASE WHEN valid THEN (file_name, row_no) END) OVER (PARTITION BY pid) AS first_valid FROM prows
), pactions AS (
    SELECT file_name, row_no, pid,
        CASE WHEN pid IS NULL THEN 'INVALID'
             WHEN pid IN (SELECT product_id FROM products) THEN 'SKIPPED'
             WHEN (file_name, row_no) = first_valid THEN 'ADDED'
             WHEN first_valid IS NOT NULL AND (file_name, row_no) > first_valid THEN 'SKIPPED'
             ELSE 'REJECTED_CONSTRAINT' END AS action
    FROM pranked
), feed AS (
    SELECT file_name, row_no, site_id, location_code AS code, is_refrigerated AS flag,
        CASE WHEN regexp_matches(regexp_replace(location_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(location_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS lid,
        CASE WHEN regexp_matches(regexp_replace(capacity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(capacity, '^\s+|\s+$', '', 'g') AS BIGINT) END AS cap
    FROM location_updates
    WHERE location_id IS NOT NULL AND regexp_replace(location_id, '^\s+|\s+$', '', 'g') <> ''
), work AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY file_name, row_no) AS k FROM feed
), start AS (
    SELECT site_id, list({'id': location_id, 'flag': is_refrigerated, 'cap': capacity}) AS locs,
        list(COALESCE(location_code, chr(0))) AS codes
    FROM storage_locations GROUP BY 1
), walk AS (
    SELECT g.site_id, CAST(0 AS BIGINT) AS k, COALESCE(s.locs, []) AS locs, COALESCE(s.codes, []) AS codes,
        CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS row_no, CAST(NULL AS BIGINT) AS location_id,
        CAST(NULL AS VARCHAR) AS action
    FROM (SELECT DISTINCT site_id FROM work) g LEFT JOIN start s ON s.site_id = g.site_id
    UNION ALL
    SELECT w.site_id, w.k + 1,
        CASE WHEN a.action = 'ADDED' THEN list_append(w.locs, {'id': x.lid, 'flag': x.flag, 'cap': x.cap})
             WHEN a.action = 'UPDATED' THEN list_transform(w.locs, lambda l: CASE WHEN l.id = x.lid
                  THEN {'id': l.id, 'flag': l.flag, 'cap': x.cap} ELSE l END)
             ELSE w.locs END,
        CASE WHEN a.action = 'ADDED' THEN list_append(w.codes, COALESCE(x.code, chr(0))) ELSE w.codes END,
        x.file_name, x.row_no, x.lid, a.action
    FROM walk w JOIN work x ON x.site_id = w.site_id AND x.k = w.k + 1,
    LATERAL (SELECT list_filter(w.locs, lambda l: l.id = x.lid)[1] AS cur_loc) f,
    LATERAL (
        SELECT CASE
            WHEN x.lid IS NULL OR x.cap IS NULL THEN 'INVALID'
            WHEN f.cur_loc IS NULL THEN
                CASE WHEN NOT COALESCE(x.flag IN ('Y', 'N'), false) OR x.cap < 0
                          OR list_contains(w.codes, COALESCE(x.code, chr(0))) THEN 'REJECTED_CONSTRAINT'
                     ELSE 'ADDED' END
            WHEN x.flag IS DISTINCT FROM f.cur_loc.flag THEN 'REJECTED_TYPE'
            WHEN x.cap < f.cur_loc.cap THEN 'REJECTED_DECREASE'
            WHEN x.cap = f.cur_loc.cap THEN 'SKIPPED'
            ELSE 'UPDATED' END AS action
    ) a
)
SELECT 'PRODUCT' AS kind, file_name, row_no, CASE WHEN action <> 'INVALID' THEN pid END AS id, action FROM pactions
UNION ALL
SELECT 'LOCATION', file_name, row_no, CASE WHEN action <> 'INVALID' THEN location_id END, action
FROM walk WHERE file_name IS NOT NULL
