SELECT a.id, a.ident, a.name, a.type, a.latitude, a.longitude, c.name AS city_name, k.name AS country_name,
       k.continent_name
FROM c_airports_final a JOIN c_cities_final c ON c.geoname_id = a.city_id
LEFT JOIN c_countries k ON k.code = c.country_code
WHERE c.country_code = 'AB'
