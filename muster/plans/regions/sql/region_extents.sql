SELECT region, min(bd_date) AS first_date, max(bd_date) AS last_date, count(bd_date) AS workouts,
       count(*) - count(bd_date) AS undated,
       count(*) FILTER (year(bd_date) NOT IN (2020, 2021)) AS out_of_range
FROM beatdown_info
WHERE starts_with(region, 'club_')
GROUP BY ALL
