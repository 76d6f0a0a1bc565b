SELECT region, ao AS site, bd_date, pax_count, fng_count, monthname(bd_date) AS month_name,
       dayname(bd_date) AS day_of_week, isoyear(bd_date)::INT AS iso_year,
       week(bd_date)::INT AS iso_week, isodow(bd_date)::INT AS iso_day
FROM beatdown_info
WHERE region IN (SELECT db_name FROM region_dbs WHERE starts_with(db_name, 'club_'))
  AND bd_date BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
