-- uses: award_year_rows, member_week_profile, member_month_profile
WITH weeks AS (
    SELECT member_id, max(posts) AS posts_week_max, max(leads) AS leads_week_max,
           max(sites) AS sites_week_max, max(sites_led) AS sites_led_week_max,
           max(all_posts) AS all_posts_week_max, sum(extra_sites)::BIGINT AS travel_bonus,
           count(*) FILTER (qsource_posts > 0) AS qsource_weeks
    FROM member_week_profile GROUP BY ALL
), months AS (
    SELECT member_id, max(posts) AS posts_month_max, max(leads) AS leads_month_max,
           max(sites) AS sites_month_max, max(sites_led) AS sites_led_month_max,
           max(places_led) AS places_led_month_max, max(qsource_posts) AS qsource_posts_month_max,
           max(blackops_posts) AS blackops_posts_month_max
    FROM member_month_profile GROUP BY ALL
), years AS (
    SELECT member_id,
           count(*) FILTER (is_post) AS posts_year,
           count(*) FILTER (is_lead) AS leads_year,
           count(*) FILTER (is_post AND forge_flag) AS forge_year,
           count(DISTINCT site_id) FILTER (is_post) AS sites_year,
           count(DISTINCT site_id) FILTER (is_lead) AS sites_led_year,
           count(DISTINCT site_id) FILTER (is_post AND forge_flag) AS forge_sites_year,
           max(site_posts) AS best_site_posts,
           count(*) FILTER (qsource_flag) AS qsource_year,
           count(*) FILTER (blackops_flag) AS blackops_year
    FROM (
        SELECT *, count(*) FILTER (is_post) OVER (PARTITION BY member_id, site_id) AS site_posts
        FROM award_year_rows
    )
    GROUP BY ALL
)
FROM (SELECT DISTINCT member_id, region, member FROM award_year_rows)
JOIN weeks USING (member_id)
JOIN months USING (member_id)
JOIN years USING (member_id)
