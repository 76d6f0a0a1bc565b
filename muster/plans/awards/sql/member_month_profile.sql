-- uses: award_year_rows
SELECT member_id, month_num,
       count(*) FILTER (is_post) AS posts,
       count(*) FILTER (is_lead) AS leads,
       count(DISTINCT site_id) FILTER (is_post) AS sites,
       count(DISTINCT site_id) FILTER (is_lead) AS sites_led,
       count(DISTINCT [site_id]) FILTER (standard_flag AND lead_flag) AS places_led,
       count(*) FILTER (qsource_flag) AS qsource_posts,
       count(*) FILTER (blackops_flag) AS blackops_posts
FROM award_year_rows
GROUP BY ALL
