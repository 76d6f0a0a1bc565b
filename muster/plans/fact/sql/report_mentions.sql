-- uses: parse_reports
SELECT DISTINCT backblast_id, member_id, region, bd_date,
       list_contains(regexp_extract_all(concat(q_list), '<@([^>]*)>', 1), member_id) AS lead_flag
FROM (
    SELECT *, unnest(regexp_extract_all(concat(pax_list, q_list), '<@([^>]*)>', 1)) AS member_id
    FROM parse_reports
)
JOIN backblasts USING (backblast_id)
