-- uses: study_workouts
WITH means AS (
    SELECT *, avg(pax_count) OVER (PARTITION BY region, week_key) AS region_mean,
           avg(pax_count) OVER (PARTITION BY region, ao, week_key) AS site_mean
    FROM study_workouts
)
SELECT region, iso_day, day_of_week,
       avg(pax_count / nullif(region_mean, 0) - 1) AS day_rel_actual,
       avg(pax_count / nullif(site_mean, 0) - 1) AS day_rel_adj
FROM means
WHERE iso_day != 7
GROUP BY ALL
