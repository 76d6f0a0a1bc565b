WITH stacked AS (
    SELECT region, 'backblasts' AS table_name, bd_date FROM backblasts
    UNION ALL SELECT region, 'bd_attendance', bd_date FROM bd_attendance
    UNION ALL SELECT region, 'attendance_view', bd_date FROM attendance_view
    UNION ALL SELECT region, 'beatdown_info', bd_date FROM beatdown_info
), expected AS (
    SELECT db_name AS region,
           unnest(['backblasts', 'bd_attendance', 'attendance_view', 'beatdown_info']) AS table_name
    FROM region_dbs WHERE starts_with(db_name, 'club_')
)
SELECT e.region, e.table_name, count(s.region) AS row_count, max(bd_date) AS last_date
FROM expected e
LEFT JOIN stacked s USING (region, table_name)
GROUP BY ALL
