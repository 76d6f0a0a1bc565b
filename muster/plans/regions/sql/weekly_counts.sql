-- uses: study_workouts
SELECT region, min(bd_date) AS week_start, coalesce(sum(pax_count), 0)::BIGINT AS pax_count,
       coalesce(sum(fng_count), 0)::BIGINT AS fng_count
FROM study_workouts
GROUP BY region, week_key
