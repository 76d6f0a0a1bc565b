-- uses: parse_reports, member_directory
-- Two names are one edit apart if the longer, less one character, is the other or equals the other
-- less the character at the same place.
WITH pieces AS (
    SELECT backblast_id, region, unnest(regexp_split_to_array(pax_list, ',|<@[^>]*>')) AS piece
    FROM parse_reports JOIN backblasts USING (backblast_id)
), written AS (
    SELECT DISTINCT backblast_id, region,
           lower(regexp_replace(piece, '^[\t-\r\x85\pZ@_*]+|[\t-\r\x85\pZ@_*]+$', '', 'g')) AS w
    FROM pieces
    WHERE length(w) >= 4
), known AS (
    SELECT region, member_id, lower(trim(string_split(member, '(')[1], ' ')) AS k
    FROM member_directory
), matches AS (
    SELECT region, w, member_id, (w != k)::INT AS distance
    FROM (SELECT DISTINCT region, w FROM written)
    JOIN known USING (region)
    WHERE abs(length(w) - length(k)) <= 1 AND list_bool_or([
        w[:i - 1] || w[i + 1:] IN (k, k[:i - 1] || k[i + 1:]) OR k[:i - 1] || k[i + 1:] = w
        FOR i IN range(1, length(w) + 2)
    ])
    QUALIFY distance = min(distance) OVER (PARTITION BY region, w)
)
SELECT backblast_id, w AS written_name, min(distance) AS distance,
       count(m.member_id)::INT AS candidates,
       CASE WHEN count(m.member_id) = 1 THEN min(m.member_id) END AS member_id
FROM written
LEFT JOIN matches m USING (region, w)
GROUP BY backblast_id, w
