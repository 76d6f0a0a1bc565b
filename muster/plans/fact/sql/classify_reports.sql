WITH titled AS (
    SELECT *, ' ' || coalesce(string_split(backblast, chr(10))[1], '') || ' ' AS title
    FROM backblasts
)
SELECT backblast_id, region, ao AS site,
       (SELECT min(id) FROM channel_list c WHERE c.region = t.region AND c.name = t.ao) AS site_id,
       regexp_matches(title, '[^\pL\pN_](?i:pre-?ruck)[^\pL\pN_]')
           OR ao IS NOT DISTINCT FROM 'rucking' AS ruck_flag,
       regexp_matches(title, '[^\pL\pN_](?i:qsource)[^\pL\pN_]|[qQ][1-9]\.[1-9]')
           OR ao IS NOT DISTINCT FROM 'qsource' AS qsource_flag,
       regexp_matches(title, '[^\pL\pN_](?i:blackops)[^\pL\pN_]')
           OR ao IS NOT DISTINCT FROM 'blackops' AS blackops_flag,
       regexp_matches(title, '[^\pL\pN_](?i:forge)[^\pL\pN_]')
           OR ao IS NOT DISTINCT FROM 'ao-forge' AS forge_flag
FROM titled t
