SELECT bd_date, year(bd_date)::INT AS year_num, month(bd_date)::INT AS month_num,
       day(bd_date)::INT AS day_num, monthname(bd_date) AS month_name,
       dayname(bd_date) AS day_of_week, isoyear(bd_date)::INT AS iso_year,
       week(bd_date)::INT AS iso_week, isodow(bd_date)::INT AS iso_day,
       CASE WHEN iso_week = 52 AND month_num = 1 THEN year_num - 1 ELSE year_num END AS legacy_year,
       legacy_year != iso_year AS legacy_wrong
FROM (SELECT bd_date FROM backblasts UNION SELECT bd_date FROM bd_attendance)
WHERE bd_date IS NOT NULL
