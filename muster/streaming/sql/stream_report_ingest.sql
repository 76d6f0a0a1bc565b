-- uses: report_mentions, classify_reports, member_directory
SELECT backblast_id, member_id, region, member, site, site_id, bd_date, lead_flag,
       NOT (ruck_flag OR qsource_flag OR blackops_flag)
           AND (site IS NULL OR site NOT IN ('1st-f', '2nd-f', '3rd-f')) AS standard_flag
FROM report_mentions
JOIN classify_reports USING (backblast_id, region)
JOIN member_directory USING (region, member_id)
WHERE bd_date IS NOT NULL AND member IS NOT NULL
