-- uses: report_week_rows
SELECT member_id, region, member, home_site, week_start, posts_4
FROM report_week_rows
WHERE posts_2 = 0 AND posts_4 > 0
