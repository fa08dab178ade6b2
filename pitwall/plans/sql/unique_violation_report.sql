q_k AS (
    SELECT 'countries_code' AS "check", nullif(trim(code), '') AS key_value FROM countries
    UNION ALL SELECT 'countries_name', nullif(trim(name), '') FROM countries
    UNION ALL SELECT 'cities_id', CAST(geoname_id AS VARCHAR) FROM cities
    UNION ALL SELECT 'airports_ident', nullif(trim(ident), '') FROM airports
    UNION ALL SELECT 'circuits_ref', lower(nullif(trim(circuit_id), '')) FROM circuits
    UNION ALL SELECT 'constructors_ref', lower(nullif(trim(constructor_id), '')) FROM constructors
    UNION ALL SELECT 'constructors_name', nullif(trim(name), '') FROM constructors
    UNION ALL SELECT 'drivers_ref', lower(nullif(trim(driver_id), '')) FROM drivers
    UNION ALL SELECT 'races_id', CAST(race_id AS VARCHAR) FROM races
    UNION ALL SELECT 'standings_key', concat_ws('|', trim(kind), CAST(season AS VARCHAR), CAST(round AS VARCHAR),
                                                lower(trim(entity_id)))
              FROM (SELECT DISTINCT * FROM standings)
)
SELECT "check", key_value, count(*) AS occurrences FROM q_k WHERE key_value IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
