q_a AS (
    SELECT id, name, latitude, longitude FROM c_airports_matched
    WHERE city_id IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
q_c AS (
    SELECT latitude, longitude FROM c_cities_final
    WHERE country_code = 'AB' AND latitude IS NOT NULL AND longitude IS NOT NULL AND population >= 100000
)
SELECT DISTINCT a.id, a.name, a.latitude, a.longitude, CAST(NULL AS BIGINT) AS city_id
FROM q_a a CROSS JOIN q_c c
WHERE 2 * 6378168.0 * asin(least(1.0, sqrt(power(sin(radians(a.latitude - c.latitude) / 2), 2) + cos(radians(c.latitude)) * cos(radians(a.latitude)) * power(sin(radians(a.longitude - c.longitude) / 2), 2)))) <= 10000
