-- uses: claimed_attendance, member_directory
SELECT c.region, c.workout_id, c.member_id, c.source, c.bd_date,
       CASE WHEN d.member_id IS NULL THEN 'unknown_id'
            WHEN d.member IS NULL THEN 'no_name'
            ELSE 'no_date' END AS reason
FROM claimed_attendance c
LEFT JOIN member_directory d ON d.region = c.region AND d.member_id = c.member_id
WHERE d.member IS NULL OR c.bd_date IS NULL
