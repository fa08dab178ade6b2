q_c AS (
    SELECT geoname_id, name, latitude, longitude FROM c_cities_final
    WHERE country_code = 'AB' AND latitude IS NOT NULL AND longitude IS NOT NULL AND name ILIKE 'S%'
),
q_a AS (
    SELECT a.id, a.iata_code, a.name, a.type, a.latitude, a.longitude, c.name AS city_name
    FROM c_airports_final a JOIN c_cities_final c ON c.geoname_id = a.city_id
    WHERE a.type IN ('medium_airport', 'large_airport') AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL
      AND c.country_code = 'AB'
),
q_p AS (
    SELECT c.geoname_id AS city_id, c.name AS city_name, a.id AS airport_id, a.iata_code, a.name AS airport_name,
           a.city_name AS city_airport, a.type AS airport_type,
           2 * 6378168.0 * asin(least(1.0, sqrt(power(sin(radians(a.latitude - c.latitude) / 2), 2) + cos(radians(c.latitude)) * cos(radians(a.latitude)) * power(sin(radians(a.longitude - c.longitude) / 2), 2)))) AS m
    FROM q_c c CROSS JOIN q_a a
)
SELECT city_id, city_name, airport_id, iata_code, airport_name, city_airport, airport_type,
       round(m / 1000.0, 3) AS distance_km
FROM q_p WHERE m <= 100000
