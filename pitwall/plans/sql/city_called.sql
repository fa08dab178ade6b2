q_param AS (
    SELECT name FROM c_cities_final WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 1
),
q_named AS (
    SELECT * FROM c_cities_final WHERE name = (SELECT name FROM q_param)
)
SELECT (SELECT count(*) FROM q_named) AS total_count, n.geoname_id, n.name, n.population, k.name AS country_name
FROM q_named n JOIN c_countries k ON k.code = n.country_code
