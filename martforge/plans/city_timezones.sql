-- include: common_geo_placed
SELECT id, city, timezone FROM zones
