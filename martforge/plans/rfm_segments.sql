-- RFM segments: equal-count tiles 1..5 per metric, ties by ascending user_id.
WITH per_user AS (
    SELECT user_id,
           max(CASE WHEN status = 4 AND order_ts >= TIMESTAMP '2021-01-01'
                    THEN CAST(order_ts AS DATE) END) AS last_closed,
           count(CASE WHEN status = 4 AND order_ts >= TIMESTAMP '2021-01-01' THEN 1 END) AS closed_orders,
           coalesce(sum(CASE WHEN status = 4 AND order_ts >= TIMESTAMP '2021-01-01' THEN cost END), 0) AS spend
    FROM shop_orders
    GROUP BY user_id
), keyed AS (
    SELECT *, coalesce(last_closed, (SELECT min(last_closed) FROM per_user)) AS recency_key
    FROM per_user
)
SELECT CAST(user_id AS BIGINT) AS user_id,
       CAST(ntile(5) OVER (ORDER BY recency_key ASC NULLS FIRST, user_id ASC NULLS FIRST) AS INTEGER) AS recency,
       CAST(ntile(5) OVER (ORDER BY closed_orders, user_id ASC NULLS FIRST) AS INTEGER) AS frequency,
       CAST(ntile(5) OVER (ORDER BY spend, user_id ASC NULLS FIRST) AS INTEGER) AS monetary_value
FROM keyed
