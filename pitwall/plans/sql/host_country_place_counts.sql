q_hosts AS (
    SELECT DISTINCT c.country_code FROM c_circuits_final ci JOIN c_cities_final c ON c.geoname_id = ci.city_id
),
q_cities AS (
    SELECT geoname_id, country_code FROM c_cities_final WHERE country_code IN (SELECT country_code FROM q_hosts)
)
SELECT k.name AS country_name, count(*) AS city_count,
       coalesce(sum((SELECT count(*) FROM c_airports_final a WHERE a.city_id = q.geoname_id)), 0) AS airport_count
FROM q_cities q JOIN c_countries k ON k.code = q.country_code
GROUP BY 1
