-- uses: automatic_achievements, manual_achievements, held_awards
WITH earned AS (
    SELECT member_id, code,
           CASE WHEN tagged_posts IS NULL THEN 'rule'
                WHEN measure IS NULL THEN 'tag'
                ELSE 'both' END AS basis
    FROM automatic_achievements
    FULL JOIN manual_achievements USING (member_id, code)
    WHERE code IN (SELECT code FROM achievement_list)
)
SELECT member_id, code,
       CASE WHEN h.code IS NULL THEN 'pending'
            WHEN e.code IS NULL THEN 'unearned'
            ELSE 'confirmed' END AS status,
       basis
FROM earned e
FULL JOIN held_awards h USING (member_id, code)
