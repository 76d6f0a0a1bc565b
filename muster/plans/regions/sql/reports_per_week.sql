-- uses: attendance_fact
SELECT region, iso_year, iso_week, count(DISTINCT workout_id) AS workouts,
       count(DISTINCT workout_id) FILTER (source = 'roster') AS roster_only
FROM attendance_fact
WHERE NOT (qsource_flag OR ruck_flag OR blackops_flag)
GROUP BY ALL
