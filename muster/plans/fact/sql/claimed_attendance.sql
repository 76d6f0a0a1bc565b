-- uses: report_mentions, classify_reports, parse_reports, roster_fill
SELECT m.backblast_id::VARCHAR AS workout_id, m.member_id, m.region, 'text' AS source,
       c.site, c.site_id, m.bd_date, b.pax_count, b.fng_count, p.achievement, m.lead_flag,
       c.ruck_flag, c.qsource_flag, c.blackops_flag, c.forge_flag
FROM report_mentions m
JOIN classify_reports c USING (backblast_id)
JOIN parse_reports p USING (backblast_id)
JOIN backblasts b USING (backblast_id)
UNION ALL
SELECT workout_id, member_id, region, 'roster', site, site_id, bd_date, pax_count, 0, NULL,
       lead_flag, false, false, false, false
FROM roster_fill
