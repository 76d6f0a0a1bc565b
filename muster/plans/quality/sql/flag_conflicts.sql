-- uses: workout_register
SELECT workout_id, 'qsource_and_blackops' AS rule, region, site, bd_date, members
FROM workout_register
WHERE qsource_flag AND blackops_flag
UNION ALL
SELECT workout_id, 'forge_and_other', region, site, bd_date, members
FROM workout_register
WHERE forge_flag AND (ruck_flag OR blackops_flag OR qsource_flag)
