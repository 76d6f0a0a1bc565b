-- uses: attendance_fact
SELECT member_id, region, home_site,
       count(*) FILTER (recent AND site = home_site) AS home_posts,
       count(*) FILTER (recent) AS recent_posts
FROM (
    SELECT *, bd_date > DATE '2022-11-06' AND starts_with(site, 'ao') AS recent FROM attendance_fact
)
GROUP BY ALL
