SELECT r.region, r.ao_id AS site_id, r.bd_date, c.name AS site,
       count(DISTINCT r.user_id)::INT AS pax_count
FROM bd_attendance r
LEFT JOIN channel_list c ON c.region = r.region AND c.id = r.ao_id
WHERE r.ao_id IS NOT NULL AND r.bd_date IS NOT NULL
  AND NOT EXISTS (
      FROM backblasts b WHERE b.region = r.region AND b.bd_date = r.bd_date AND b.ao = c.name
  )
GROUP BY ALL
