-- Per-user RFM measures over shop_orders (closed: status 4 from 2021-01-01).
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
