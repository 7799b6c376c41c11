-- include: common_geo_placed
SELECT user_id, timezone, (event_time AT TIME ZONE 'UTC') AT TIME ZONE timezone AS local_time FROM latest
