-- Located window events of 2022-03-01..2022-05-31 placed in their nearest city.
WITH cities AS (
    SELECT CAST(id AS INTEGER) AS id, trim(city) AS city,
           TRY_CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS lat,
           TRY_CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS lng
    FROM geo_cities
), zones AS (
    SELECT c.id, c.city,
           CASE WHEN c.city IN ('Adelaide', 'Brisbane', 'Canberra', 'Darwin', 'Hobart', 'Melbourne', 'Perth', 'Sydney')
                THEN 'Australia/' || c.city
                ELSE (SELECT 'Australia/' || a.city FROM cities a
                      WHERE a.city IN ('Adelaide', 'Brisbane', 'Canberra', 'Darwin', 'Hobart', 'Melbourne', 'Perth', 'Sydney')
                        AND a.lat IS NOT NULL AND a.lng IS NOT NULL AND c.lat IS NOT NULL AND c.lng IS NOT NULL
                      ORDER BY 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.lat - c.lat) / 2), 2)
                               + cos(radians(c.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lng - c.lng) / 2), 2)))), a.id
                      LIMIT 1) END AS timezone
    FROM cities c
), ev AS (
    SELECT event_type,
           CASE WHEN event_type = 'message' AND event.message_channel_to IS NOT NULL THEN 'channel_message'
                ELSE event_type END AS kind,
           CASE event_type WHEN 'message' THEN event.message_from WHEN 'reaction' THEN event.reaction_from
                           WHEN 'subscription' THEN event."user" END AS user_id,
           TRY_CAST(event.datetime AS TIMESTAMP) AS event_time, lat, lon,
           event.message_id AS message_id, event.message_to AS message_to,
           event.subscription_channel AS subscription_channel
    FROM geo_events
    WHERE date BETWEEN DATE '2022-03-01' AND DATE '2022-05-31'
), flat AS (
    SELECT * FROM ev WHERE event_time IS NOT NULL
), located AS (
    SELECT *, row_number() OVER () AS rid FROM flat WHERE lat IS NOT NULL AND lon IS NOT NULL
), placed AS (
    SELECT l.*, c.id AS city_id, c.city, z.timezone,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.lat - l.lat) / 2), 2)
               + cos(radians(l.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - l.lon) / 2), 2)))) AS distance_km
    FROM located l, cities c JOIN zones z ON z.id = c.id
    WHERE c.lat IS NOT NULL AND c.lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.rid ORDER BY distance_km, c.id) = 1
), msgs AS (
    SELECT * FROM placed WHERE kind = 'channel_message'
), latest AS (
    SELECT * FROM msgs
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, message_id DESC, city_id, lat DESC, lon DESC) = 1
), latest_old AS (
    SELECT * FROM msgs WHERE CAST(event_time AS DATE) <= DATE '2022-05-31' - INTERVAL 27 DAY
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, message_id DESC, city_id, lat DESC, lon DESC) = 1
), visits AS (
    SELECT user_id, city_id, city, min(event_time) AS first_time FROM msgs GROUP BY user_id, city_id, city
), travel AS (
    SELECT user_id, count(*) AS travel_count,
           string_agg(city, ', ' ORDER BY first_time, city_id) AS travel_array
    FROM visits GROUP BY user_id
)
