q_p AS (
    SELECT c.circuit_ref, a.id AS airport_id, a.name AS airport_name, a.iata_code,
           2 * 6378168.0 * asin(least(1.0, sqrt(power(sin(radians(a.latitude - CAST(c.lat AS DOUBLE)) / 2), 2)
               + cos(radians(CAST(c.lat AS DOUBLE))) * cos(radians(a.latitude))
               * power(sin(radians(a.longitude - CAST(c.lon AS DOUBLE)) / 2), 2)))) AS m
    FROM c_circuits_conf c CROSS JOIN c_airports a
    WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL AND a.type IN ('medium_airport', 'large_airport')
      AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL
),
q_r AS (
    SELECT *, row_number() OVER (PARTITION BY circuit_ref ORDER BY m, airport_id) AS rn FROM q_p
)
SELECT circuit_ref, airport_id, airport_name, iata_code, round(m / 1000.0, 3) AS distance_km FROM q_r WHERE rn = 1
