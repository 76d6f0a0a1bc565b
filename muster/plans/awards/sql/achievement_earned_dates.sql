-- uses: award_year_rows, award_rules
WITH so_far AS (
    SELECT d.member_id, d.region, d.bd_date,
           count(*) FILTER (r.qsource_flag) AS qsource_year,
           count(*) FILTER (r.qsource_flag AND r.month_num = d.month_num)
               AS qsource_posts_month_max,
           count(*) FILTER (r.is_lead AND r.month_num = d.month_num) AS leads_month_max,
           count(*) FILTER (r.is_lead AND yearweek(r.bd_date) = yearweek(d.bd_date))
               AS leads_week_max,
           count(DISTINCT [r.site_id])
               FILTER (r.standard_flag AND r.lead_flag AND r.month_num = d.month_num)
               AS places_led_month_max,
           count(*) FILTER (r.is_lead) AS leads_year,
           count(*) FILTER ((r.standard_flag OR r.blackops_flag)
                            AND yearweek(r.bd_date) = yearweek(d.bd_date)) AS all_posts_week_max,
           count(*) FILTER (r.is_post) + count(*) FILTER (r.blackops_flag) AS all_posts_year,
           count(*) FILTER (r.is_post AND r.site_id = d.site_id) AS best_site_posts,
           count(*) FILTER (r.is_post AND r.forge_flag) AS forge_year
    FROM (SELECT DISTINCT member_id, region, bd_date, month_num, site_id FROM award_year_rows) d
    JOIN award_year_rows r ON r.member_id = d.member_id AND r.bd_date <= d.bd_date
    GROUP BY d.member_id, d.region, d.bd_date, d.site_id
), figures AS (
    UNPIVOT so_far ON COLUMNS(* EXCLUDE (member_id, region, bd_date)) INTO NAME figure VALUE measure
)
SELECT member_id, code, region, min(bd_date) AS earned_on,
       (rank() OVER (PARTITION BY region, code ORDER BY min(bd_date)))::INT AS region_rank
FROM figures
JOIN award_rules USING (figure)
WHERE measure >= threshold
GROUP BY member_id, code, region
