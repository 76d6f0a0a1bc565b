-- uses: attendance_fact
WITH counted AS (
    SELECT *, date_trunc('month', bd_date)::DATE AS month_start,
           row_number() OVER (PARTITION BY region, workout_id) = 1 AS once,
           count(*) FILTER (lead_flag)
               OVER (PARTITION BY region, site, year_num, month_num, member_id) AS own_leads
    FROM attendance_fact
    WHERE standard_flag AND starts_with(site, 'ao')
), months AS (
    SELECT region, site, month_start, count(DISTINCT workout_id) AS workouts, count(*) AS posts,
           count(DISTINCT member_id) AS members,
           count(DISTINCT member_id) FILTER (lead_flag) AS leaders,
           coalesce(sum(fng_count) FILTER (once), 0)::BIGINT AS newcomers,
           posts / workouts AS avg_turnout,
           max(own_leads) / nullif(count(*) FILTER (lead_flag), 0) AS top_leader_share
    FROM counted
    GROUP BY region, site, month_start
)
SELECT m.*, m.posts - earlier.posts AS posts_change
FROM months m
LEFT JOIN months earlier ON earlier.region = m.region AND earlier.site = m.site
                        AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
