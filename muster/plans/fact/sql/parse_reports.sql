-- W stands for Unicode white space. A list is in one of three groups, by the form of its label.
WITH found AS (
    SELECT *,
           regexp_extract(backblast, replace(
               '(?i)(?:(?:_pax:|pax:W|paxW:)([^\n]*)|(?:pax:|paxW)(<[^\n]*)|pax(<@[^\n]*))(\n?)',
               'W', '[\t-\r\x85\pZ]'), ['a', 'b', 'c', 'line_end']) AS pax,
           regexp_extract(backblast, replace(
               '(?i)(?:(?:_q:|q:W|qW:)([^\n]*)|(?:q:|qW)(<[^\n]*)|q(<@[^\n]*))(\n?)',
               'W', '[\t-\r\x85\pZ]'), ['a', 'b', 'c', 'line_end']) AS led
    FROM backblasts
)
SELECT backblast_id,
       string_split(backblast, chr(10))[1] AS title,
       CASE WHEN pax.line_end != '' THEN nullif(concat(pax.a, pax.b, pax.c), '') END AS pax_list,
       CASE WHEN led.line_end != '' THEN nullif(concat(led.a, led.b, led.c), '') END AS q_list,
       nullif(regexp_replace(regexp_extract(backblast, '(?i)achievement:([^\n]*)\n', 1),
                             '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS achievement,
       nullif(regexp_replace(regexp_extract(backblast, '(?i)points:([^\n]*)\n', 1),
                             '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS points
FROM found
