WITH lines AS (
    SELECT backblast_id, region,
           nullif(regexp_replace(
               regexp_extract(backblast, '(?i)(?:ao|location|where):([^\n]*)\n', 1),
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS site_line
    FROM backblasts
    WHERE ao IN ('rucking', 'qsource', 'blackops', 'ao-forge')
)
SELECT backblast_id, l.region, site_line, min(c.id) AS actual_site_id, min(c.name) AS actual_site
FROM lines l
LEFT JOIN channel_list c ON c.region = l.region AND CASE
    WHEN starts_with(site_line, '<#') THEN c.id = regexp_split_to_array(site_line[3:], '[|>]')[1]
    ELSE c.name = lower(regexp_replace(site_line, '^#', '')) END
GROUP BY ALL
