WITH means AS (
    SELECT *, avg(pax_count) OVER (PARTITION BY region, ao, yearweek(bd_date)) AS site_mean
    FROM backblasts
    WHERE bd_date IS NOT NULL AND starts_with(ao, 'ao')
)
SELECT region, isodow(bd_date)::INT AS iso_day, dayname(bd_date) AS day_of_week,
       count(*) AS reports, avg(pax_count) AS mean_pax,
       avg(pax_count / nullif(site_mean, 0)) AS mean_ratio
FROM means
GROUP BY ALL
