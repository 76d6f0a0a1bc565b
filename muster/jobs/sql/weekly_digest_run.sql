-- uses: lapsed_members, idle_leaders
WITH entries AS (
    SELECT region, home_site, member_id, member, 'lapsed' AS kind, member AS entry
    FROM lapsed_members
    UNION ALL
    SELECT region, home_site, member_id, member, 'idle',
           CASE WHEN last_lead IS NULL THEN member || ' (no Q yet)'
                ELSE member || ' (' || days_since_lead || ' days since last Q)' END
    FROM idle_leaders
), lists AS (
    SELECT region, user_id AS recipient_id,
           coalesce(list(entry ORDER BY member, member_id) FILTER (kind = 'lapsed'), []) AS lapsed,
           coalesce(list(entry ORDER BY member, member_id) FILTER (kind = 'idle'), []) AS idle
    FROM entries
    JOIN (SELECT DISTINCT region, ao AS home_site, user_id FROM site_qs) USING (region, home_site)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
), names AS (
    SELECT region, user_id AS recipient_id, min(site_q) AS leader_name FROM site_qs GROUP BY ALL
)
SELECT region, recipient_id, leader_name, lapsed, idle,
       concat('Hello ', coalesce(leader_name, 'site leader'),
              ', here is this week''s news about the members of your site.',
              CASE WHEN len(lapsed) > 0 THEN
                  E'\n\nNot seen lately, and worth a message:\n- '
                  || array_to_string(lapsed, E'\n- ')
              END,
              CASE WHEN len(idle) > 0 THEN
                  E'\n\nComing regularly, and due to lead:\n- '
                  || array_to_string(idle, E'\n- ')
              END) AS message
FROM lists
JOIN names USING (region, recipient_id)
