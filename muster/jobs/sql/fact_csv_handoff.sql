-- uses: attendance_fact
SELECT workout_id, member_id, member, site, f.bd_date, f.pax_count, lead_flag,
       length(backblast)::INT AS text_chars, sha256(backblast) AS text_sha256
FROM attendance_fact f
LEFT JOIN backblasts b ON b.backblast_id::VARCHAR = f.workout_id
