-- uses: member_year_profile
WITH scores AS (
    SELECT region, member_id, member,
           unnest(['posts', 'leads', 'qsource', 'travel']) AS board,
           unnest([posts_year + blackops_year, leads_year, qsource_year, travel_bonus]) AS score
    FROM member_year_profile
)
SELECT region, board,
       (row_number() OVER (PARTITION BY region, board ORDER BY score DESC, member_id))::INT
           AS place,
       member_id, member, score
FROM scores
WHERE score > 0
QUALIFY place <= 10
