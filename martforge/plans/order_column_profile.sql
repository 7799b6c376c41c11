-- Minimum, maximum, mean and null count of the order store's time and money columns.
WITH t AS (
    SELECT date_diff('microsecond', TIMESTAMP '1970-01-01', order_ts) / 1e6 AS order_ts,
           CAST(bonus_payment AS DOUBLE) AS bonus_payment, CAST(payment AS DOUBLE) AS payment,
           CAST(cost AS DOUBLE) AS cost, CAST(bonus_grant AS DOUBLE) AS bonus_grant
    FROM shop_orders
)
SELECT 'order_ts' AS column_name, min(order_ts) AS min_value, max(order_ts) AS max_value, avg(order_ts) AS mean_value,
       count(*) - count(order_ts) AS null_count, count(*) AS row_count FROM t
UNION ALL SELECT 'bonus_payment', min(bonus_payment), max(bonus_payment), avg(bonus_payment),
       count(*) - count(bonus_payment), count(*) FROM t
UNION ALL SELECT 'payment', min(payment), max(payment), avg(payment), count(*) - count(payment), count(*) FROM t
UNION ALL SELECT 'cost', min(cost), max(cost), avg(cost), count(*) - count(cost), count(*) FROM t
UNION ALL SELECT 'bonus_grant', min(bonus_grant), max(bonus_grant), avg(bonus_grant),
       count(*) - count(bonus_grant), count(*) FROM t
