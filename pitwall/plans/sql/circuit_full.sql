SELECT ci.circuit_ref, ci.name, ci.lat, ci.lon, ci.city_id, c.name AS city_name, k.name AS country_name,
       k.continent_name
FROM c_circuits_final ci LEFT JOIN c_cities_final c ON c.geoname_id = ci.city_id
LEFT JOIN c_countries k ON k.code = c.country_code
