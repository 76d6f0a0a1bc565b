-- uses: claimed_attendance, member_directory
WITH named AS (
    SELECT c.*, d.member
    FROM claimed_attendance c
    JOIN member_directory d USING (region, member_id)
    WHERE d.member IS NOT NULL AND c.bd_date IS NOT NULL
), homes AS (
    SELECT member_id, site AS home
    FROM named
    WHERE bd_date > DATE '2022-11-06' AND starts_with(site, 'ao')
    GROUP BY member_id, site
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, site) = 1
)
SELECT workout_id, member_id, region, source, member, site, site_id, bd_date, pax_count, fng_count,
       achievement,
       lead_flag OR EXISTS (
           FROM q_fixes f WHERE f.region = n.region AND f.pax = n.member AND f.bd_date = n.bd_date
       ) AS lead_flag,
       ruck_flag, qsource_flag, blackops_flag, forge_flag,
       NOT (ruck_flag OR qsource_flag OR blackops_flag)
           AND (site IS NULL OR site NOT IN ('1st-f', '2nd-f', '3rd-f')) AS standard_flag,
       year(bd_date)::INT AS year_num, month(bd_date)::INT AS month_num,
       day(bd_date)::INT AS day_num, isoyear(bd_date)::INT AS iso_year,
       week(bd_date)::INT AS iso_week, monthname(bd_date) AS month_name,
       dayname(bd_date) AS day_of_week, coalesce(home, 'unknown') AS home_site
FROM named n
LEFT JOIN homes USING (member_id)
