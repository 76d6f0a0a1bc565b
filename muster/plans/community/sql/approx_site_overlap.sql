WITH crowds AS (
    SELECT *, count(*) OVER (PARTITION BY region, ao_id) AS size
    FROM (SELECT DISTINCT region, ao_id, user_id FROM bd_attendance WHERE user_id IS NOT NULL)
)
SELECT region, a.ao_id AS site_a, b.ao_id AS site_b,
       count(*) / (max(a.size + b.size) - count(*)) AS overlap
FROM crowds a
JOIN crowds b USING (region, user_id)
WHERE a.ao_id < b.ao_id
GROUP BY ALL
HAVING overlap >= 0.5
