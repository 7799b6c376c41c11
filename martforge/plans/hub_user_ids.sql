-- include: common_vault_staged
SELECT user_id FROM hub_users
