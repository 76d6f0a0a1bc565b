-- uses: attendance_fact, award_rules, held_awards
WITH posts AS (
    SELECT *, standard_flag AND site_id IS NOT NULL AS is_post, is_post AND lead_flag AS is_lead
    FROM attendance_fact WHERE year_num BETWEEN 2020 AND 2022
), counts AS (
    SELECT year_num, member_id,
           count(*) FILTER (qsource_flag) AS qsource_year,
           count(*) FILTER (is_lead) AS leads_year,
           count(*) FILTER (is_post OR blackops_flag) AS all_posts_year,
           count(*) FILTER (is_post AND forge_flag) AS forge_year
    FROM posts GROUP BY year_num, member_id
    UNION ALL BY NAME
    SELECT year_num, member_id,
           count(*) FILTER (qsource_flag) AS qsource_posts_month_max,
           count(*) FILTER (is_lead) AS leads_month_max,
           count(DISTINCT [site_id]) FILTER (standard_flag AND lead_flag) AS places_led_month_max
    FROM posts GROUP BY year_num, member_id, month_num
    UNION ALL BY NAME
    SELECT year_num, member_id,
           count(*) FILTER (is_lead) AS leads_week_max,
           count(*) FILTER (standard_flag OR blackops_flag) AS all_posts_week_max
    FROM posts GROUP BY year_num, member_id, iso_year, iso_week
    UNION ALL BY NAME
    SELECT year_num, member_id, count(*) FILTER (is_post) AS best_site_posts
    FROM posts GROUP BY year_num, member_id, site_id
), earned AS (
    SELECT year_num, member_id, code
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (year_num, member_id)) INTO NAME figure VALUE measure)
    JOIN award_rules USING (figure)
    WHERE measure >= threshold
    UNION
    SELECT year_num, member_id, achievement FROM posts
), held AS (
    SELECT 2022 AS year_num, member_id, code FROM held_awards
), ledger AS (
    SELECT *, false AS is_new, NULL AS list_pos FROM held
    UNION ALL
    SELECT year_num, member_id, code, true, min(list_pos)
    FROM (FROM earned EXCEPT FROM held) JOIN achievement_list USING (code) GROUP BY ALL
)
SELECT year_num, member_id, code, is_new,
       if(is_new, row_number() OVER (PARTITION BY year_num, member_id ORDER BY is_new, list_pos),
          NULL)::INT AS award_no,
       count(*) OVER (PARTITION BY member_id, code ORDER BY year_num)::INT AS times_held
FROM ledger
