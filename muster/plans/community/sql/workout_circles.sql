-- uses: roster_posts
WITH RECURSIVE posts AS (
    SELECT *, count(*) OVER (PARTITION BY region, member_id) AS own_posts FROM roster_posts
), links AS (
    SELECT region, a.member_id AS one, b.member_id AS other
    FROM posts a JOIN posts b USING (region, site_id, bd_date)
    WHERE a.member_id != b.member_id
    GROUP BY ALL
    HAVING count(*) >= 5 AND 3 * count(*) >= max(greatest(a.own_posts, b.own_posts))
), reached(region, member_id, via) AS (
    SELECT region, member_id, member_id FROM roster_posts
    UNION
    SELECT r.region, member_id, other
    FROM reached r JOIN links l ON l.region = r.region AND one = via
), circles AS (
    SELECT region, member_id, min(via) AS circle_id FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY region, circle_id) AS circle_size,
       (SELECT count(*) FROM links l WHERE l.region = c.region AND one = member_id) AS companions
FROM circles c
