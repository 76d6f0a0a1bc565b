WITH days AS (
    SELECT region, user_id AS member_id, bd_date,
           bd_date - lag(bd_date) OVER (PARTITION BY region, user_id ORDER BY bd_date) AS pause
    FROM bd_attendance
    WHERE user_id IS NOT NULL AND bd_date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'
    GROUP BY region, user_id, bd_date
), numbered AS (
    SELECT *, count(*) FILTER (pause > 14)
                  OVER (PARTITION BY region, member_id ORDER BY bd_date) AS spell
    FROM days
)
SELECT region, member_id, min(bd_date) AS first_date, max(bd_date) AS last_date,
       count(*)::INT AS active_days, DATE '2023-01-01' - max(bd_date) > 14 AS ended
FROM numbered
GROUP BY region, member_id, spell
