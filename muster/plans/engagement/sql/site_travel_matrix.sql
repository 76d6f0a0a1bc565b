-- uses: attendance_fact
SELECT region, home_site, site, count(*) AS posts, count(DISTINCT member_id) AS members,
       count(*) / sum(count(*)) OVER (PARTITION BY region, home_site) AS share
FROM attendance_fact
WHERE bd_date > DATE '2022-11-06' AND starts_with(site, 'ao')
GROUP BY region, home_site, site
