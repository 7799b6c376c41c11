-- include: common_geo_placed
, firsts AS (
    SELECT city_id, CAST(event_time AS DATE) AS d, 'user' AS k FROM msgs
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, message_id, city_id) = 1
), kinds AS (
    SELECT city_id, CAST(event_time AS DATE) AS d,
           CASE WHEN kind = 'channel_message' THEN 'message' ELSE kind END AS k
    FROM placed WHERE kind IN ('channel_message', 'reaction', 'subscription')
    UNION ALL SELECT * FROM firsts
), weekly AS (
    SELECT CAST(date_trunc('month', d) AS DATE) AS month, CAST(date_trunc('week', d) AS DATE) AS week,
           city_id AS zone_id,
           count(*) FILTER (WHERE k = 'message') AS wm, count(*) FILTER (WHERE k = 'reaction') AS wr,
           count(*) FILTER (WHERE k = 'subscription') AS ws, count(*) FILTER (WHERE k = 'user') AS wu
    FROM kinds GROUP BY ALL
), monthly AS (
    SELECT *, sum(wm) OVER m AS mm, sum(wr) OVER m AS mr, sum(ws) OVER m AS ms, sum(wu) OVER m AS mu
    FROM weekly WINDOW m AS (PARTITION BY month, zone_id)
)
SELECT month, week, zone_id,
       CAST(nullif(wm, 0) AS BIGINT) AS week_message, CAST(nullif(wr, 0) AS BIGINT) AS week_reaction,
       CAST(nullif(ws, 0) AS BIGINT) AS week_subscription, CAST(nullif(wu, 0) AS BIGINT) AS week_user,
       CAST(CASE WHEN wm > 0 THEN mm END AS BIGINT) AS month_message,
       CAST(CASE WHEN wr > 0 THEN mr END AS BIGINT) AS month_reaction,
       CAST(CASE WHEN ws > 0 THEN ms END AS BIGINT) AS month_subscription,
       CAST(CASE WHEN wu > 0 THEN mu END AS BIGINT) AS month_user
FROM monthly WHERE wm > 0
