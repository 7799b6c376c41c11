-- include: common_vault_staged
, oldest AS (SELECT group_id FROM hub_groups ORDER BY registration_dt NULLS LAST, group_id LIMIT 10)
SELECT a.group_id, a.cnt_added_users, p.cnt_users_in_group_with_messages,
       p.cnt_users_in_group_with_messages / a.cnt_added_users AS group_conversion
FROM oldest o JOIN added a ON a.group_id = o.group_id LEFT JOIN posters p ON p.group_id = o.group_id
