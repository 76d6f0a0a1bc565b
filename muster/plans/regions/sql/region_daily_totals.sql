-- uses: study_workouts
WITH days AS (
    SELECT region, bd_date, count(*) AS workouts,
           coalesce(sum(pax_count), 0)::BIGINT AS pax_count,
           coalesce(sum(fng_count), 0)::BIGINT AS fng_count
    FROM study_workouts GROUP BY ALL
)
SELECT *, pax_count / nullif(avg(pax_count) OVER same_week, 0) - 1 AS pax_rel,
       fng_count / nullif(avg(fng_count) OVER same_week, 0) - 1 AS fng_rel
FROM days
WINDOW same_week AS (PARTITION BY region, yearweek(bd_date))
