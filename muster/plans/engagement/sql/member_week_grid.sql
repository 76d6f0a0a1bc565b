-- uses: attendance_fact
WITH weeks AS (
    SELECT region, iso_year, iso_week, min(bd_date) AS week_start FROM attendance_fact GROUP BY ALL
), grid AS (
    SELECT member_id, week_start, region, count(workout_id) AS posts
    FROM (SELECT DISTINCT member_id, region FROM attendance_fact)
    JOIN weeks USING (region)
    LEFT JOIN attendance_fact USING (region, member_id, iso_year, iso_week)
    GROUP BY ALL
)
SELECT *,
       (sum(posts) OVER (history ROWS 1 PRECEDING))::BIGINT AS posts_2,
       (sum(posts) OVER (history ROWS 3 PRECEDING))::BIGINT AS posts_4
FROM grid
WINDOW history AS (PARTITION BY member_id ORDER BY week_start)
