-- include: common_courier_staged
, rows AS (
    SELECT d.courier_id, year(o.order_ts) AS y, month(o.order_ts) AS m, o.sum, d.rate, d.tip_sum,
           CASE WHEN o.sum IS NULL OR d.rate IS NULL THEN NULL
                WHEN d.rate < 4 THEN greatest(o.sum * 0.05, 100)
                WHEN d.rate < 4.5 THEN greatest(o.sum * 0.07, 150)
                WHEN d.rate < 4.9 THEN greatest(o.sum * 0.08, 175)
                ELSE greatest(o.sum * 0.10, 200) END AS payout
    FROM orders o LEFT JOIN deliveries d ON d.delivery_id = o.delivery_id
), agg AS (
    SELECT courier_id, y, m, count(*) AS n, sum(sum) AS total, sum(rate) AS rate_sum, count(rate) AS rate_n,
           sum(payout) AS payouts, sum(tip_sum) AS tips
    FROM rows GROUP BY ALL
), names AS (SELECT DISTINCT ON (id) id, name FROM couriers WHERE id IS NOT NULL)
SELECT a.courier_id, nm.name AS courier_name, CAST(a.y AS SMALLINT) AS settlement_year,
       CAST(a.m AS SMALLINT) AS settlement_month, CAST(a.n AS INTEGER) AS orders_count,
       CAST(a.total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(round(CAST(a.rate_sum AS DECIMAL(38,10)) / a.rate_n, 2) AS DECIMAL(14,2)) AS rate_avg,
       CAST(round(a.total * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(round(a.payouts, 2) AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(a.tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(round(a.payouts + a.tips * 0.95, 2) AS DECIMAL(14,2)) AS courier_reward_sum
FROM agg a LEFT JOIN names nm ON nm.id = a.courier_id
