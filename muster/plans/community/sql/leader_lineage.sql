WITH RECURSIVE plausible AS (
    FROM bd_attendance
    WHERE user_id IS NOT NULL AND bd_date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'
), members AS (
    SELECT region, user_id, min(bd_date) AS first_date FROM plausible GROUP BY ALL
), parents AS (
    SELECT m.region, m.user_id AS member_id, min(senior.user_id) AS parent_id
    FROM members m
    JOIN plausible r ON r.region = m.region AND r.user_id = m.user_id AND r.bd_date = m.first_date
    LEFT JOIN members senior ON senior.region = m.region AND senior.user_id = r.q_user_id
                            AND senior.first_date < m.first_date
    GROUP BY ALL
), ancestry(region, member_id, ancestor, steps) AS (
    SELECT region, member_id, member_id, 0 FROM parents
    UNION ALL
    SELECT a.region, a.member_id, p.parent_id, steps + 1
    FROM ancestry a JOIN parents p ON p.region = a.region AND p.member_id = a.ancestor
    WHERE p.parent_id IS NOT NULL
)
FROM parents
JOIN (
    SELECT region, member_id, arg_max(ancestor, steps) AS founder_id, max(steps) AS depth
    FROM ancestry GROUP BY ALL
) USING (region, member_id)
JOIN (
    SELECT region, ancestor AS member_id, count(*) - 1 AS descendants FROM ancestry GROUP BY ALL
) USING (region, member_id)
