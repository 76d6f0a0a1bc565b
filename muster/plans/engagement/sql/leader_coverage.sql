-- uses: attendance_fact, lapsed_members, idle_leaders
WITH needs AS (
    SELECT m.region, m.home_site, count(*) AS members, count(l.member_id) AS lapsed,
           count(i.member_id) AS idle,
           (SELECT count(DISTINCT user_id)
            FROM site_qs q WHERE q.region = m.region AND q.ao = m.home_site) AS leaders
    FROM (SELECT DISTINCT region, home_site, member_id FROM attendance_fact) m
    LEFT JOIN lapsed_members l ON l.member_id = m.member_id
    LEFT JOIN idle_leaders i ON i.member_id = m.member_id
    WHERE m.home_site != 'unknown'
    GROUP BY m.region, m.home_site
)
SELECT *, CASE WHEN leaders = 0 THEN lapsed + idle ELSE 0 END AS unreached
FROM needs
