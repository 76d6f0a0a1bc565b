SELECT region, ao AS site, isoyear(bd_date)::INT AS iso_year, week(bd_date)::INT AS iso_week,
       count(*) AS reports, coalesce(sum(b.pax_count), 0)::BIGINT AS pax_count,
       avg(b.pax_count) AS mean_pax
FROM backblasts b
WHERE bd_date IS NOT NULL AND starts_with(ao, 'ao')
GROUP BY ALL
