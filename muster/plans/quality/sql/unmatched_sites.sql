WITH names AS (
    SELECT 'backblasts' AS source, region, ao FROM backblasts
    UNION ALL SELECT 'site_qs', region, ao FROM site_qs
)
SELECT source, region, ao AS site_ref, count(*) AS row_count,
       (SELECT min(name) FROM channel_list c
        WHERE c.region = n.region AND c.name = lower(trim(n.ao, ' '))) AS suggestion
FROM names n
WHERE ao IS NOT NULL AND NOT EXISTS (FROM channel_list c WHERE c.region = n.region AND c.name = ao)
GROUP BY source, region, ao
UNION ALL
SELECT 'bd_attendance', region, ao_id, count(*), NULL
FROM bd_attendance r
WHERE ao_id IS NOT NULL
  AND NOT EXISTS (FROM channel_list c WHERE c.region = r.region AND c.id = ao_id)
GROUP BY region, ao_id
