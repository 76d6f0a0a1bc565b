-- uses: award_year_rows
SELECT member_id, iso_year, iso_week,
       count(*) FILTER (is_post) AS posts,
       count(*) FILTER (is_lead) AS leads,
       count(DISTINCT site_id) FILTER (is_post) AS sites,
       count(DISTINCT site_id) FILTER (is_lead) AS sites_led,
       greatest(sites - 1, 0) AS extra_sites,
       count(*) FILTER (standard_flag OR blackops_flag) AS all_posts,
       count(*) FILTER (qsource_flag) AS qsource_posts
FROM award_year_rows
GROUP BY member_id, iso_year, iso_week
