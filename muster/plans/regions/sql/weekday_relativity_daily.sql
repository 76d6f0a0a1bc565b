-- uses: region_daily_totals
SELECT region, isodow(bd_date)::INT AS iso_day, dayname(bd_date) AS day_of_week,
       avg(pax_rel) AS day_pax_rel, avg(fng_rel) AS day_fng_rel
FROM region_daily_totals
WHERE iso_day != 7
GROUP BY ALL
