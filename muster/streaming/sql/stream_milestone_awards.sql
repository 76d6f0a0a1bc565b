-- uses: roster_posts
SELECT region, member_id, year(bd_date)::INT AS year_num,
       (row_number() OVER (PARTITION BY region, member_id, year_num ORDER BY arrived_at))::INT
           AS milestone,
       arrived_at::DATE AS reached_on
FROM roster_posts
QUALIFY milestone IN (25, 50, 100, 150, 200)
