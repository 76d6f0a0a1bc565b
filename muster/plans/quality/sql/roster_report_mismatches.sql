-- uses: roster_posts, report_mentions
WITH reports AS (
    SELECT backblast_id, region, ao AS site, bd_date FROM backblasts
), tagged AS (
    SELECT r.region, site, r.bd_date, split_part(member_id, '|', 1) AS member_id
    FROM reports r JOIN report_mentions USING (backblast_id)
), recorded AS (
    SELECT p.region, name AS site, bd_date, member_id
    FROM roster_posts p JOIN channel_list c ON c.region = p.region AND c.id = p.site_id
)
SELECT *, 'roster' AS found_in
FROM (FROM recorded EXCEPT FROM tagged) SEMI JOIN reports USING (region, site, bd_date)
UNION ALL
SELECT *, 'report'
FROM (FROM tagged EXCEPT FROM recorded) SEMI JOIN recorded USING (region, site, bd_date)
