-- uses: attendance_fact
WITH counted AS (
    FROM attendance_fact WHERE standard_flag OR blackops_flag
), members AS (
    SELECT region, iso_year, iso_week, min(bd_date) AS week_start,
           count(DISTINCT member_id) AS members
    FROM counted GROUP BY ALL
), workouts AS (
    SELECT region, iso_year, iso_week, count(*) AS workouts,
           coalesce(sum(pax_count), 0)::BIGINT AS pax_count,
           coalesce(sum(fng_count), 0)::BIGINT AS fng_count
    FROM (SELECT DISTINCT region, iso_year, iso_week, workout_id, pax_count, fng_count FROM counted)
    GROUP BY ALL
)
SELECT region, week_start, workouts, pax_count, fng_count, members + fng_count AS unique_posters,
       pax_count / workouts AS avg_posts_per_workout,
       pax_count / nullif(unique_posters, 0) AS avg_posts_per_member
FROM members
JOIN workouts USING (region, iso_year, iso_week)
WHERE week_start BETWEEN DATE '2021-08-02' AND DATE '2022-01-09'
