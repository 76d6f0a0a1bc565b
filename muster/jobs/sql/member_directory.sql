SELECT id AS member_id, region,
       CASE WHEN profile.display_name = '' THEN real_name ELSE profile.display_name END AS member,
       real_name, profile.real_name AS real_name_profile, profile.email AS email, deleted
FROM member_list
