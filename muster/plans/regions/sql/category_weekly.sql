-- uses: workout_register
WITH categories AS (
    SELECT *, unnest(['standard', 'qsource', 'blackops', 'ruck', 'forge']) AS category,
           unnest([standard_flag, qsource_flag, blackops_flag, ruck_flag, forge_flag]) AS belongs
    FROM workout_register
)
SELECT region, category, min(bd_date) AS week_start, count(*) AS workouts,
       coalesce(sum(pax_count), 0)::BIGINT AS pax_count
FROM categories
WHERE belongs
GROUP BY region, category, yearweek(bd_date)
HAVING week_start BETWEEN DATE '2021-08-02' AND DATE '2022-01-09'
