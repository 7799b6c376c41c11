-- include: common_vault_staged
SELECT a.group_id, a.cnt_added_users, p.cnt_users_in_group_with_messages,
       p.cnt_users_in_group_with_messages / a.cnt_added_users AS group_conversion
FROM hub_groups g JOIN added a ON a.group_id = g.group_id LEFT JOIN posters p ON p.group_id = g.group_id
