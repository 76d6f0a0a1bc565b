-- uses: roster_posts
WITH posts AS (
    SELECT *, min(bd_date) FILTER (lead_flag) OVER (PARTITION BY region, member_id) AS first_lead
    FROM roster_posts
    WHERE bd_date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'
), members AS (
    SELECT region, member_id, first_lead - min(bd_date) AS waited,
           count(*) FILTER (bd_date < first_lead) AS run_up
    FROM posts
    GROUP BY region, member_id, first_lead
)
SELECT region, count(*) AS members, count(waited) AS leaders, median(waited) AS median_days,
       median(run_up) FILTER (waited IS NOT NULL) AS median_posts
FROM members
GROUP BY ALL
