-- uses: report_mentions
WITH recorded AS (
    SELECT region, ao AS site, bd_date, count(pax) AS recorded
    FROM attendance_view WHERE ao IS NOT NULL AND bd_date IS NOT NULL GROUP BY ALL
), extracted AS (
    SELECT b.region, b.ao AS site, b.bd_date, count(*) AS extracted
    FROM report_mentions JOIN backblasts b USING (backblast_id) GROUP BY ALL
)
SELECT *, extracted - recorded AS difference
FROM recorded
LEFT JOIN extracted USING (region, site, bd_date)
