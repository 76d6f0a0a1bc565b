-- uses: member_week_grid
WITH states AS (
    SELECT *, posts_2 = 0 AND posts_4 > 0 AS is_lapsed,
           lag(posts_2 = 0 AND posts_4 > 0, 1, false)
               OVER (PARTITION BY member_id ORDER BY week_start) AS was_lapsed
    FROM member_week_grid
)
SELECT region, week_start,
       count(*) FILTER (posts_2 > 0) AS active,
       count(*) FILTER (is_lapsed) AS lapsed,
       count(*) FILTER (is_lapsed AND NOT was_lapsed) AS newly_lapsed,
       count(*) FILTER (was_lapsed AND posts > 0) AS returned
FROM states
GROUP BY ALL
