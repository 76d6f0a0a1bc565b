-- uses: attendance_fact
SELECT *, standard_flag AND site_id IS NOT NULL AS is_post, is_post AND lead_flag AS is_lead
FROM attendance_fact
WHERE year_num = 2022
