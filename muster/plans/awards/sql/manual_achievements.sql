-- uses: award_year_rows
SELECT *, EXISTS (FROM achievement_list l WHERE l.code = t.code) AS in_catalogue
FROM (
    SELECT member_id, achievement AS code, region, min(bd_date) AS first_date,
           count(*) AS tagged_posts
    FROM award_year_rows WHERE achievement IS NOT NULL GROUP BY ALL
) t
