SELECT DISTINCT pax_id AS member_id, regexp_replace(flag, '_awarded$', '') AS code
FROM (UNPIVOT awarded_table ON COLUMNS('_awarded$') INTO NAME flag VALUE announced)
WHERE announced
