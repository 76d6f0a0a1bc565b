-- uses: parse_reports, report_mentions
WITH tagged AS (
    SELECT backblast_id, count(member_id) AS tags, count(*) FILTER (lead_flag) AS leaders
    FROM backblasts LEFT JOIN report_mentions USING (backblast_id) GROUP BY ALL
)
SELECT region, date_trunc('month', posted_at)::DATE AS posted_month, count(*) AS reports,
       count(*) FILTER (backblast IS NULL OR backblast = '') AS no_text,
       count(*) FILTER (pax_list IS NULL) AS no_pax_line,
       count(*) FILTER (leaders = 0) AS no_leader,
       count(*) FILTER (tags < pax_count) AS tags_below,
       count(*) FILTER (tags = pax_count) AS tags_equal,
       count(*) FILTER (tags > pax_count) AS tags_above
FROM backblasts
JOIN parse_reports USING (backblast_id)
JOIN tagged USING (backblast_id)
GROUP BY ALL
