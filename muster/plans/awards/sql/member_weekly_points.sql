-- uses: award_year_rows, parse_reports
WITH granted AS (
    SELECT member_id, iso_year, iso_week,
           CASE WHEN regexp_full_match(points, '-?[0-9]{1,6}') THEN points::BIGINT END AS worth
    FROM award_year_rows
    JOIN parse_reports ON backblast_id::VARCHAR = workout_id
    WHERE points IS NOT NULL
), weekly AS (
    SELECT member_id, iso_year, iso_week, coalesce(sum(worth), 0)::BIGINT AS points,
           count(*) - count(worth) AS invalid_tags
    FROM granted GROUP BY ALL
)
SELECT *, (sum(points) OVER (PARTITION BY member_id ORDER BY iso_year, iso_week))::BIGINT
              AS points_to_date
FROM weekly
