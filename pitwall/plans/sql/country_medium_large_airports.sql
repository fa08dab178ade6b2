SELECT a.id, a.ident, a.name, a.type, a.latitude, a.longitude, a.city_id, c.name AS city_name
FROM c_airports_final a JOIN c_cities_final c ON c.geoname_id = a.city_id
WHERE a.type IN ('medium_airport', 'large_airport') AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL
  AND c.country_code = 'AB'
