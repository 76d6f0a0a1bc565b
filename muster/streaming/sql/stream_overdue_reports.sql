WITH days AS (
    SELECT r.region, ao_id AS site_id, bd_date, name AS site,
           min(recorded_at) + INTERVAL 48 HOUR AS deadline
    FROM bd_attendance r
    JOIN channel_list c ON c.region = r.region AND c.id = r.ao_id
    WHERE bd_date IS NOT NULL
    GROUP BY ALL
)
SELECT region, site_id, bd_date, site, deadline::DATE AS due_on
FROM days d
WHERE NOT EXISTS (
    FROM backblasts b
    WHERE b.region = d.region AND b.ao = d.site AND b.bd_date = d.bd_date AND posted_at <= deadline
)
