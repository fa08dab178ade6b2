SELECT id, ident, name, latitude, longitude, iso_country FROM c_airports_matched
WHERE city_id IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
