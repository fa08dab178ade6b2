SELECT geoname_id, name, population, latitude, longitude FROM c_cities_final
WHERE country_code = 'AB' AND latitude IS NOT NULL AND longitude IS NOT NULL
