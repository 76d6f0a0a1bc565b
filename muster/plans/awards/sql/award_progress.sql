-- uses: member_year_profile, member_week_profile, member_month_profile, award_rules
WITH figures AS (
    UNPIVOT (SELECT *, posts_year + blackops_year AS all_posts_year FROM member_year_profile)
    ON COLUMNS(* EXCLUDE (member_id, region, member)) INTO NAME figure VALUE best
), under_way AS (
    SELECT member_id, figure || '_week_max' AS figure, so_far
    FROM (UNPIVOT member_week_profile ON leads, all_posts INTO NAME figure VALUE so_far)
    WHERE iso_year = 2022 AND iso_week = 52
    UNION ALL
    SELECT member_id, figure || '_month_max', so_far
    FROM (UNPIVOT member_month_profile ON leads, places_led, qsource_posts
          INTO NAME figure VALUE so_far)
    WHERE month_num = 12
)
SELECT member_id, code, region, if(ends_with(figure, '_max'), so_far, best) AS measure, threshold,
       threshold - measure AS missing
FROM figures
JOIN award_rules USING (figure)
LEFT JOIN under_way USING (member_id, figure)
WHERE measure > 0 AND best < threshold
QUALIFY threshold = min(threshold) OVER (PARTITION BY member_id, figure)
