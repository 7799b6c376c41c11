-- include: common_geo_placed
, pairs AS (
    SELECT a.user_id AS user_left, b.user_id AS user_right,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS dist
    FROM latest a, latest b
    WHERE a.user_id <> b.user_id
)
SELECT user_left, user_right, dist AS distance_km FROM pairs WHERE dist <= 1
