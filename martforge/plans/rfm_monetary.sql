-- include: common_rfm_measures
SELECT CAST(user_id AS BIGINT) AS user_id,
       CAST(ntile(5) OVER (ORDER BY spend, user_id ASC NULLS FIRST) AS INTEGER) AS monetary_value
FROM keyed
