-- The location feed applied per site in (file_name, row_no) order, one recursive step per row, carrying
-- the site's locations (id, flag, capacity) and the codes already taken.
WITH RECURSIVE feed AS (
    SELECT file_name, row_no, site_id, location_code AS code, is_refrigerated AS flag,
        CASE WHEN regexp_matches(regexp_replace(location_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(location_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS lid,
        CASE WHEN regexp_matches(regexp_replace(capacity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
             THEN TRY_CAST(regexp_replace(capacity, '^\s+|\s+$', '', 'g') AS BIGINT) END AS cap
    FROM location_updates
    WHERE location_id IS NOT NULL AND regexp_replace(location_id, '^\s+|\s+$', '', 'g') <> ''
), work AS (
    SELECT f.*, COALESCE(s.site_id, f.site_id) AS home,
        row_number() OVER (PARTITION BY COALESCE(s.site_id, f.site_id) ORDER BY file_name, row_no) AS k
    FROM feed f LEFT JOIN storage_locations s ON s.location_id = f.lid
), start AS (
    SELECT site_id, list({'id': location_id, 'flag': is_refrigerated, 'cap': capacity}) AS locs,
        list(COALESCE(location_code, chr(0))) AS codes
    FROM storage_locations GROUP BY 1
), walk AS (
    SELECT g.home, CAST(0 AS BIGINT) AS k, COALESCE(s.locs, []) AS locs, COALESCE(s.codes, []) AS codes,
        CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS row_no, CAST(NULL AS BIGINT) AS site_id, CAST(NULL AS BIGINT) AS location_id,
        CAST(NULL AS VARCHAR) AS action, CAST(NULL AS BIGINT) AS capacity_after
    FROM (SELECT DISTINCT home FROM work) g LEFT JOIN start s ON s.site_id = g.home
    UNION ALL
    SELECT w.home, w.k + 1,
        CASE WHEN a.action = 'ADDED' THEN list_append(w.locs, {'id': x.lid, 'flag': x.flag, 'cap': x.cap})
             WHEN a.action = 'UPDATED' THEN list_transform(w.locs, lambda l: CASE WHEN l.id = x.lid
                  THEN {'id': l.id, 'flag': l.flag, 'cap': x.cap} ELSE l END)
             ELSE w.locs END,
        CASE WHEN a.action = 'ADDED' THEN list_append(w.codes, COALESCE(x.code, chr(0))) ELSE w.codes END,
        x.file_name, x.row_no, x.site_id, x.lid, a.action,
        CASE WHEN a.action = 'ADDED' OR a.action = 'UPDATED' THEN x.cap
             ELSE cur.cap END
    FROM walk w JOIN work x ON x.home = w.home AND x.k = w.k + 1,
    LATERAL (SELECT list_filter(w.locs, lambda l: l.id = x.lid)[1] AS cur_loc) f,
    LATERAL (SELECT f.cur_loc.flag AS flag, f.cur_loc.cap AS cap) cur,
    LATERAL (
        SELECT CASE
            WHEN x.lid IS NULL OR x.cap IS NULL THEN 'INVALID'
            WHEN f.cur_loc IS NULL THEN
                CASE WHEN NOT COALESCE(x.flag IN ('Y', 'N'), false) OR x.cap < 0
                          OR list_contains(w.codes, COALESCE(x.code, chr(0))) THEN 'REJECTED_CONSTRAINT'
                     ELSE 'ADDED' END
            WHEN x.flag IS DISTINCT FROM cur.flag THEN 'REJECTED_TYPE'
            WHEN x.cap < cur.cap THEN 'REJECTED_DECREASE'
            WHEN x.cap = cur.cap THEN 'SKIPPED'
            ELSE 'UPDATED' END AS action
    ) a
)
SELECT file_name, row_no, site_id, location_id, action, capacity_after FROM walk WHERE file_name IS NOT NULL
