-- uses: award_year_rows, automatic_achievements, manual_achievements
WITH earned AS (
    SELECT member_id, region, member, 'has_' || code AS flag
    FROM (SELECT DISTINCT member_id, region, member FROM award_year_rows)
    LEFT JOIN (
        SELECT member_id, code FROM automatic_achievements
        UNION
        SELECT member_id, code FROM manual_achievements
    ) USING (member_id)
)
SELECT member_id, region, member, COLUMNS('^has_') > 0
FROM earned
PIVOT (count(*) FOR flag IN (
    'has_the_priest', 'has_the_monk', 'has_night_owl', 'has_leader_of_men', 'has_the_boss',
    'has_be_the_hammer_not_the_nail', 'has_cadre', 'has_ice_breaker', 'has_el_presidente',
    'has_el_quatro', 'has_golden_boy', 'has_centurion', 'has_karate_kid', 'has_crazy_person',
    'has_long_haul', 'has_holding_down_the_fort', 'has_fire_and_steel', 'has_storm_rider',
    'has_6_pack', 'has_road_crew', 'has_first_light'
))
