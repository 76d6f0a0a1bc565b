-- uses: attendance_fact
WITH home AS (
    SELECT region, member,
           count(*) FILTER (standard_flag) AS standard_home,
           count(*) FILTER (blackops_flag) AS blackops_home,
           count(*) FILTER (ruck_flag) AS ruck_home,
           count(*) FILTER (qsource_flag) AS qsource_home
    FROM attendance_fact WHERE iso_year = 2021 GROUP BY ALL
), shown AS (
    SELECT region, rtrim(string_split(pax, '(')[1], ' ') AS name, coalesce(ao, '') AS ao
    FROM attendance_view
    WHERE isoyear(bd_date) = 2021 AND pax != '' AND NOT starts_with(pax, '(')
), away AS (
    SELECT h.region, h.member,
           count(*) FILTER (ao NOT IN ('blackops', 'rucking', 'qsource')) AS standard_away,
           count(*) FILTER (ao = 'blackops') AS blackops_away,
           count(*) FILTER (ao = 'rucking') AS ruck_away,
           count(*) FILTER (ao = 'qsource') AS qsource_away
    FROM home h
    LEFT JOIN shown s ON s.name = h.member AND s.region != h.region
    GROUP BY ALL
)
SELECT region, member,
       standard_home, standard_away, standard_home + standard_away AS standard_total,
       blackops_home, blackops_away, blackops_home + blackops_away AS blackops_total,
       ruck_home, ruck_away, ruck_home + ruck_away AS ruck_total,
       qsource_home, qsource_away, qsource_home + qsource_away AS qsource_total
FROM home
JOIN away USING (region, member)
