-- uses: member_week_grid, attendance_fact
WITH members AS (
    SELECT member_id, member, home_site, max(bd_date) FILTER (lead_flag) AS last_lead
    FROM attendance_fact GROUP BY ALL
), latest AS (
    FROM member_week_grid
    WHERE week_start < DATE '2023-01-01'
    QUALIFY week_start = max(week_start) OVER (PARTITION BY region)
)
FROM latest
JOIN members USING (member_id)
WHERE home_site != 'unknown'
