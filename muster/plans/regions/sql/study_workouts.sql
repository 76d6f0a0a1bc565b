SELECT *, yearweek(bd_date) AS week_key, isodow(bd_date)::INT AS iso_day,
       dayname(bd_date) AS day_of_week
FROM beatdown_info
WHERE starts_with(region, 'club_') AND starts_with(ao, 'ao')
  AND bd_date BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
