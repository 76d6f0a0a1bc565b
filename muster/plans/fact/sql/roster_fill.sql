-- uses: missing_reports, roster_posts
SELECT region, site_id || ':' || strftime(bd_date, '%Y-%m-%d') AS workout_id, member_id,
       site_id, site, bd_date, pax_count, lead_flag
FROM missing_reports
JOIN roster_posts USING (region, site_id, bd_date)
