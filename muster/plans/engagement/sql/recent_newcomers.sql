-- uses: attendance_fact
SELECT member_id, region, member, home_site, first_date,
       min(site) FILTER (bd_date = first_date) AS first_site,
       count(*) FILTER (bd_date < DATE '2023-01-01') AS posts,
       bool_or(bd_date > first_date AND bd_date < DATE '2023-01-01') AS came_back
FROM (SELECT *, min(bd_date) OVER (PARTITION BY member_id) AS first_date FROM attendance_fact)
WHERE first_date BETWEEN DATE '2022-12-04' AND DATE '2022-12-31'
GROUP BY ALL
