-- include: common_geo_placed
SELECT user_id, travel_count, travel_array FROM travel
