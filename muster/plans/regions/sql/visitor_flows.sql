WITH bracketed AS (
    SELECT *, substr(pax, strpos(pax, '(') + 1) AS rest
    FROM attendance_view
    WHERE bd_date IS NOT NULL AND strpos(pax, '(') > 1
), visits AS (
    SELECT DISTINCT 'club_' || lower(trim(string_split(rest, ')')[1], ' ')) AS from_region,
           region AS to_region, rtrim(string_split(pax, '(')[1], ' ') AS visitor, ao, bd_date
    FROM bracketed
    WHERE contains(rest, ')')
)
SELECT from_region, to_region, isoyear(bd_date)::INT AS iso_year, count(*) AS posts,
       count(DISTINCT visitor) AS visitors
FROM visits
WHERE from_region != to_region AND from_region IN (SELECT db_name FROM region_dbs)
GROUP BY ALL
