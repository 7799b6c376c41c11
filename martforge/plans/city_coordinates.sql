-- City list with trimmed names and decimal-comma coordinates as doubles.
SELECT CAST(id AS INTEGER) AS id, trim(city) AS city,
       TRY_CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS lat,
       TRY_CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS lng
FROM geo_cities
