-- include: common_vault_staged
SELECT group_id, user_id, user_id_from, event, event_dt FROM satellite
