WITH weeks AS (
    SELECT DISTINCT region, user_id AS member_id, date_trunc('week', bd_date)::DATE AS monday
    FROM bd_attendance
    WHERE user_id IS NOT NULL AND bd_date < DATE '2023-01-01'
), marked AS (
    SELECT *, lag(monday) OVER (PARTITION BY region, member_id ORDER BY monday)
                  IS DISTINCT FROM monday - 7 AS begins
    FROM weeks
), runs AS (
    SELECT region, member_id, first_monday, count(*)::INT AS weeks,
           bool_or(monday = DATE '2022-12-26') AS is_current
    FROM (
        SELECT *, max(monday) FILTER (begins)
                      OVER (PARTITION BY region, member_id ORDER BY monday) AS first_monday
        FROM marked
    )
    GROUP BY ALL
)
SELECT region, member_id, sum(weeks)::INT AS active_weeks, count(*)::INT AS streaks,
       max(weeks) AS longest_weeks,
       first(first_monday ORDER BY weeks DESC, first_monday) AS longest_start,
       coalesce(max(weeks) FILTER (is_current), 0) AS current_weeks
FROM runs
GROUP BY ALL
