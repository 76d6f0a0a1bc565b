-- uses: attendance_fact, claimed_attendance
SELECT workout_id, member_id, region, f.member, f.bd_date, f.lead_flag
FROM attendance_fact f
JOIN claimed_attendance c USING (region, workout_id, member_id)
WHERE f.lead_flag AND NOT c.lead_flag
