-- uses: member_directory
WITH keyed AS (
    SELECT 'channel_name' AS check_name, [region, name] AS parts FROM channel_list
    UNION ALL SELECT 'member_name', [region, member] FROM member_directory
    UNION ALL SELECT 'site_leader', [region, ao] FROM site_qs
    UNION ALL SELECT 'award_code', [code] FROM achievement_list
    UNION ALL SELECT 'ledger_member', [pax_id] FROM awarded_table
    UNION ALL SELECT 'roster_post', [region, ao_id, bd_date::VARCHAR, user_id] FROM bd_attendance
), counted AS (
    SELECT check_name, list_count(parts) = len(parts) AS complete, count(*) AS copies
    FROM keyed GROUP BY check_name, parts
)
SELECT check_name, coalesce(sum(copies), 0)::BIGINT AS total_rows,
       coalesce(sum(copies) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (complete) AS distinct_keys,
       count(*) FILTER (complete AND copies > 1) AS repeated_keys,
       coalesce(max(copies) FILTER (complete), 0) AS max_rows,
       repeated_keys = 0 AS passed
FROM unnest(['channel_name', 'member_name', 'site_leader', 'award_code', 'ledger_member',
             'roster_post']) AS checks(check_name)
LEFT JOIN counted USING (check_name)
GROUP BY check_name
