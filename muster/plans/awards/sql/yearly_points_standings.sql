-- uses: member_year_profile, member_weekly_points
WITH parts AS (
    SELECT member_id, region, member, posts_year + blackops_year AS posts, leads_year AS leads,
           travel_bonus, qsource_weeks,
           (SELECT coalesce(sum(points), 0)::BIGINT
            FROM member_weekly_points w WHERE w.member_id = p.member_id) AS tagged_points
    FROM member_year_profile p
), scored AS (
    SELECT *, posts + 2 * leads + travel_bonus + qsource_weeks + tagged_points AS score FROM parts
)
SELECT *, rank() OVER (PARTITION BY region ORDER BY score DESC) AS region_rank
FROM scored
