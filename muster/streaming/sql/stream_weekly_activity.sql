-- uses: roster_posts
SELECT region, date_trunc('week', bd_date)::DATE AS week_monday, count(*) AS posts,
       count(DISTINCT member_id) AS unique_posters, count(DISTINCT (site_id, bd_date)) AS site_days
FROM roster_posts
GROUP BY ALL
