-- uses: award_ledger_audit, held_awards, member_directory
WITH catalogue AS (
    FROM achievement_list QUALIFY row_number() OVER (PARTITION BY code ORDER BY list_pos) = 1
), numbered AS (
    SELECT a.member_id, a.code, d.region, c.name, c.verb,
           ((SELECT count(*) FROM held_awards h WHERE h.member_id = a.member_id)
            + row_number() OVER (PARTITION BY a.member_id ORDER BY c.list_pos))::INT AS award_no
    FROM award_ledger_audit a
    JOIN catalogue c USING (code)
    JOIN member_directory d USING (member_id)
    WHERE a.status = 'pending'
)
SELECT *, concat('Well done, <@', member_id, '>! You have earned *', name, '* for ', verb,
                 '. That is your award #', award_no, ' this year.') AS message
FROM numbered
