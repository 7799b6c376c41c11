-- include: common_vault_staged
SELECT * FROM staged
