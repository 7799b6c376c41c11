-- include: common_vault_staged
SELECT group_id, registration_dt FROM hub_groups
