FROM (VALUES
    ('the_priest', 'qsource_year', 25),
    ('the_monk', 'qsource_posts_month_max', 4),
    ('leader_of_men', 'leads_month_max', 4),
    ('the_boss', 'leads_month_max', 6),
    ('be_the_hammer_not_the_nail', 'leads_week_max', 6),
    ('cadre', 'places_led_month_max', 7),
    ('el_presidente', 'leads_year', 20),
    ('6_pack', 'all_posts_week_max', 6),
    ('el_quatro', 'all_posts_year', 25),
    ('golden_boy', 'all_posts_year', 50),
    ('centurion', 'all_posts_year', 100),
    ('karate_kid', 'all_posts_year', 150),
    ('crazy_person', 'all_posts_year', 200),
    ('holding_down_the_fort', 'best_site_posts', 50),
    ('fire_and_steel', 'forge_year', 20)
) AS rules(code, figure, threshold)
