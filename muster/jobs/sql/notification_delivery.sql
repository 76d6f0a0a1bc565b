-- uses: weekly_digest_run, awards_run, attendance_fact
WITH messages AS (
    SELECT region, 'digest' AS kind, recipient_id AS subject, len(lapsed) + len(idle) AS items,
           message
    FROM weekly_digest_run
    UNION ALL
    SELECT region, 'award', member_id || ':' || code, 1, message FROM awards_run
), counts AS (
    SELECT region, counted || 's' AS subject,
           (SELECT count(*) FROM messages m WHERE m.region = r.region AND m.kind = counted) AS items
    FROM (SELECT DISTINCT region FROM attendance_fact) r, unnest(['digest', 'award']) AS k(counted)
)
FROM messages
UNION ALL
SELECT region, 'summary', subject, items,
       concat('Run of 2023-01-01 finished for ', region, '. Number of ', subject, ': ', items, '.')
FROM counts
