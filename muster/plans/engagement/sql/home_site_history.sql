-- uses: attendance_fact
WITH sundays AS (
    SELECT member_id, region, DATE '2022-01-02' + 7 * week::INT AS sunday
    FROM (SELECT DISTINCT member_id, region FROM attendance_fact), range(53) AS weeks(week)
), homes AS (
    SELECT s.member_id, s.region, sunday, coalesce(f.site, 'unknown') AS home
    FROM sundays s
    LEFT JOIN attendance_fact f ON f.member_id = s.member_id AND starts_with(f.site, 'ao')
                               AND f.bd_date BETWEEN sunday - 55 AND sunday
    GROUP BY s.member_id, s.region, sunday, f.site
    QUALIFY row_number() OVER (PARTITION BY s.member_id, sunday ORDER BY count(*) DESC, f.site) = 1
), runs AS (
    SELECT *, sunday - 7 * (row_number() OVER (PARTITION BY member_id, home ORDER BY sunday))::INT
                  AS run
    FROM homes
)
SELECT member_id, min(sunday) AS valid_from, max(sunday) AS valid_to, region, home AS home_site
FROM runs
GROUP BY member_id, region, home, run
