-- include: common_vault_staged
SELECT group_id, user_id FROM links
