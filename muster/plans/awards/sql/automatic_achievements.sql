-- uses: member_year_profile, award_rules
WITH figures AS (
    UNPIVOT (SELECT *, posts_year + blackops_year AS all_posts_year FROM member_year_profile)
    ON COLUMNS(* EXCLUDE (member_id, region, member)) INTO NAME figure VALUE measure
)
SELECT member_id, code, region, measure, threshold
FROM figures
JOIN award_rules USING (figure)
WHERE measure >= threshold
