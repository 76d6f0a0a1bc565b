SELECT region, ao_id AS site_id, bd_date, user_id AS member_id,
       coalesce(bool_or(q_user_id = user_id), false) AS lead_flag, count(*) AS times_recorded,
       first(q_user_id ORDER BY recorded_at DESC, q_user_id) FILTER (q_user_id IS NOT NULL)
           AS latest_leader_id
FROM bd_attendance
WHERE user_id IS NOT NULL AND ao_id IS NOT NULL AND bd_date IS NOT NULL
GROUP BY ALL
