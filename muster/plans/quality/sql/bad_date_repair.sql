WITH implausible AS (
    SELECT *, posted_at::DATE AS posted_on
    FROM backblasts
    WHERE bd_date IS NULL OR bd_date NOT BETWEEN posted_on - 60 AND posted_on
), tried AS (
    SELECT *, (SELECT max(posted_on - delay::INT) FROM range(61) AS delays(delay)
               WHERE strftime(posted_on - delay::INT, '%m%d') = strftime(bd_date, '%m%d'))
                  AS same_day
    FROM implausible
)
SELECT backblast_id, region, bd_date,
       CASE WHEN bd_date IS NULL THEN 'missing'
            WHEN bd_date > posted_on THEN 'future'
            ELSE 'too_old' END AS problem,
       coalesce(same_day, posted_on) AS repaired_date,
       CASE WHEN same_day IS NULL THEN 'posted' ELSE 'year' END AS repair
FROM tried
