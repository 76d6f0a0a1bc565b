WITH RECURSIVE traits AS (
    SELECT id, nullif(lower(trim(profile.email, ' ')), '') AS email,
           nullif(lower(trim(profile.real_name, ' ')), '') AS name,
           nullif(lower(trim(string_split(profile.display_name, '(')[1], ' ')), '') AS nickname
    FROM member_list
), links AS (
    SELECT a.id AS one, b.id AS other FROM traits a JOIN traits b USING (email)
    UNION
    SELECT a.id, b.id FROM traits a JOIN traits b USING (name, nickname)
), reached(member_id, via) AS (
    SELECT id, id FROM member_list
    UNION
    SELECT member_id, other FROM reached JOIN links ON one = via
), people AS (
    SELECT member_id, region, min(via) AS person_id
    FROM reached JOIN member_list ON id = member_id GROUP BY ALL
)
SELECT member_id, person_id, count(*) OVER person AS accounts,
       count(DISTINCT region) OVER person AS regions
FROM people
WINDOW person AS (PARTITION BY person_id)
