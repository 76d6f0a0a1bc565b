-- uses: awards_run, held_awards
SELECT *, (count(*) OVER (PARTITION BY member_id))::INT AS awards_held
FROM (
    SELECT member_id, code, false AS is_new FROM held_awards
    UNION ALL
    SELECT member_id, code, true FROM awards_run
)
