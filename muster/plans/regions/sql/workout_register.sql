-- uses: attendance_fact
SELECT workout_id, region, source, site, bd_date, pax_count, fng_count, ruck_flag, qsource_flag,
       blackops_flag, forge_flag, standard_flag, count(*) AS members,
       count(*) FILTER (lead_flag) AS leaders
FROM attendance_fact
GROUP BY ALL
