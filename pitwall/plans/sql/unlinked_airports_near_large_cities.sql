q_a AS (
    SELECT id, name, latitude, longitude FROM c_airports_matched
    WHERE city_id IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
q_c AS (
    SELECT geoname_id, name, population, latitude, longitude FROM c_cities_final
    WHERE country_code = 'AB' AND latitude IS NOT NULL AND longitude IS NOT NULL AND population >= 100000
),
q_p AS (
    SELECT a.id AS airport_id, a.name AS airport_name, a.latitude, a.longitude, c.geoname_id AS city_id,
           c.name AS city_name, c.population, 2 * 6378168.0 * asin(least(1.0, sqrt(power(sin(radians(a.latitude - c.latitude) / 2), 2) + cos(radians(c.latitude)) * cos(radians(a.latitude)) * power(sin(radians(a.longitude - c.longitude) / 2), 2)))) AS distance_m
    FROM q_a a CROSS JOIN q_c c
)
SELECT * FROM q_p WHERE distance_m <= 10000
