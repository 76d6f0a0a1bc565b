WITH months AS (
    SELECT DISTINCT region, user_id, date_trunc('month', bd_date)::DATE AS month_start
    FROM bd_attendance
    WHERE user_id IS NOT NULL AND bd_date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'
), members AS (
    SELECT region, user_id, min(month_start) AS cohort FROM months GROUP BY ALL
), ages AS (
    SELECT *, unnest(range(date_diff('month', cohort, DATE '2023-01-01')))::INT AS months_since
    FROM members
)
SELECT a.region, cohort, months_since, count(*) AS cohort_size, count(m.user_id) AS active,
       count(m.user_id) / count(*) AS retention
FROM ages a
LEFT JOIN months m ON m.region = a.region AND m.user_id = a.user_id
                  AND m.month_start = cohort + to_months(months_since)
GROUP BY ALL
