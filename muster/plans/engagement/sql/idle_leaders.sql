-- uses: report_week_rows
SELECT member_id, region, member, home_site, posts_2, last_lead,
       (DATE '2023-01-01' - last_lead)::INT AS days_since_lead
FROM report_week_rows
WHERE posts_2 > 0 AND (days_since_lead > 28 OR (last_lead IS NULL AND posts_2 > 4))
