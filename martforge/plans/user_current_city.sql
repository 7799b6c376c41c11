-- include: common_geo_placed
SELECT user_id, city_id, city FROM latest
