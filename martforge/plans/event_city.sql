-- include: common_geo_placed
SELECT event_type, kind, user_id, event_time, lat, lon, city_id, distance_km FROM placed
