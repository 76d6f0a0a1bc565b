SELECT region, ao AS site, min(bd_date) AS first_date, max(bd_date) AS last_date,
       count(bd_date) AS workouts
FROM beatdown_info
WHERE starts_with(region, 'club_') AND ao IS NOT NULL
GROUP BY ALL
