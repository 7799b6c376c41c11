-- include: common_geo_placed
, members AS (
    SELECT DISTINCT user_id, subscription_channel AS channel FROM flat
    WHERE event_type = 'subscription' AND user_id IS NOT NULL AND subscription_channel IS NOT NULL
), direct AS (
    SELECT user_id AS a, message_to AS b FROM flat
    WHERE event_type = 'message' AND message_to IS NOT NULL AND user_id IS NOT NULL
), near AS (
    SELECT a.user_id AS user_left, b.user_id AS user_right
    FROM latest a, latest b
    WHERE a.user_id <> b.user_id
      AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 1
)
SELECT n.user_left, n.user_right, l.city_id AS zone_id,
       (l.event_time AT TIME ZONE 'UTC') AT TIME ZONE l.timezone AS local_time
FROM near n JOIN latest l ON l.user_id = n.user_left
WHERE EXISTS (SELECT 1 FROM members ml JOIN members mr ON ml.channel = mr.channel
              WHERE ml.user_id = n.user_left AND mr.user_id = n.user_right)
  AND NOT EXISTS (SELECT 1 FROM direct d WHERE (d.a = n.user_left AND d.b = n.user_right)
                                            OR (d.a = n.user_right AND d.b = n.user_left))
