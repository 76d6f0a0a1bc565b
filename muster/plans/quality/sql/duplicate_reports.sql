SELECT backblast_id, region, first_value(backblast_id) OVER alike AS original_id,
       count(*) OVER alike AS copies,
       backblast IS NOT DISTINCT FROM first_value(backblast) OVER alike AS same_text
FROM backblasts
WINDOW alike AS (
    PARTITION BY region, ao, bd_date, q, coq, pax_count, fng_count ORDER BY posted_at, backblast_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY backblast_id != original_id
