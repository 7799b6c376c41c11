-- include: common_rfm_measures
SELECT CAST(user_id AS BIGINT) AS user_id,
       CAST(ntile(5) OVER (ORDER BY recency_key ASC NULLS FIRST, user_id ASC NULLS FIRST) AS INTEGER) AS recency
FROM keyed
