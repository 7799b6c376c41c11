-- Staged deliveries (one row per order id) and detail-layer orders and deliveries.
WITH staged AS (
    SELECT DISTINCT ON (order_id) order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, sum, tip_sum
    FROM delivery_feed
), orders AS (
    SELECT order_id,
           CAST(time_bucket(INTERVAL 1 SECOND, order_ts + INTERVAL 500 MILLISECOND) AS TIMESTAMP) AS order_ts,
           delivery_id, sum
    FROM staged
), deliveries AS (
    SELECT delivery_id,
           CAST(time_bucket(INTERVAL 1 SECOND, delivery_ts + INTERVAL 500 MILLISECOND) AS TIMESTAMP) AS delivery_ts,
           courier_id, address, rate, tip_sum
    FROM staged
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY order_ts, order_id) = 1
), payouts AS (
    SELECT order_id, courier_id, rate, sum,
           CAST(CASE WHEN sum IS NULL OR rate IS NULL THEN NULL
                     WHEN rate < 4 THEN greatest(sum * 0.05, 100)
                     WHEN rate < 4.5 THEN greatest(sum * 0.07, 150)
                     WHEN rate < 4.9 THEN greatest(sum * 0.08, 175)
                     ELSE greatest(sum * 0.10, 200) END AS DECIMAL(14,2)) AS payout
    FROM staged
)
