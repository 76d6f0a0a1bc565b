-- uses: attendance_fact, roster_posts
WITH arrived AS (
    SELECT f.*, coalesce(b.posted_at, p.arrived_at) AS arrival
    FROM attendance_fact f
    LEFT JOIN roster_posts p USING (region, site_id, bd_date, member_id)
    LEFT JOIN backblasts b ON b.backblast_id::VARCHAR = f.workout_id
)
SELECT workout_id, member_id, region, source, site, bd_date, pax_count, lead_flag, standard_flag,
       home_site,
       CASE WHEN arrival < TIMESTAMP '2022-07-01' THEN 1
            WHEN arrival < TIMESTAMP '2022-12-01' THEN 2
            ELSE 3 END AS first_batch
FROM arrived
