SELECT region, pax, ao AS site, count(*) AS posts, min(bd_date) AS first_date,
       max(bd_date) AS last_date,
       (sum(count(*)) OVER (PARTITION BY region, pax))::BIGINT AS member_posts
FROM attendance_view
WHERE pax IS NOT NULL AND ao NOT IN ('rucking', 'qsource')
GROUP BY region, pax, ao
