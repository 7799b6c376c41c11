-- include: common_geo_placed
SELECT l.user_id, l.city AS actual_city, coalesce(o.city, l.city) AS home_city,
       t.travel_count, t.travel_array,
       (l.event_time AT TIME ZONE 'UTC') AT TIME ZONE l.timezone AS local_time
FROM latest l
LEFT JOIN latest_old o ON o.user_id = l.user_id
JOIN travel t ON t.user_id = l.user_id
