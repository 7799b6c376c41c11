-- include: common_geo_placed
SELECT l.user_id, coalesce(o.city_id, l.city_id) AS city_id, coalesce(o.city, l.city) AS city
FROM latest l LEFT JOIN latest_old o ON o.user_id = l.user_id
