q_d AS (SELECT DISTINCT lower(trim(driver_id)) AS k FROM drivers),
q_c AS (SELECT DISTINCT lower(trim(constructor_id)) AS k FROM constructors),
q_n AS (SELECT DISTINCT lower(trim(nationality)) AS k FROM nationality_map)
SELECT 'results_race' AS relation, count(*) FILTER (WHERE race_id IS NOT NULL AND race_id NOT IN (SELECT race_id FROM races WHERE race_id IS NOT NULL)) AS orphan_rows FROM results
UNION ALL SELECT 'results_driver', count(*) FILTER (WHERE driver_id IS NOT NULL AND lower(trim(driver_id)) NOT IN (SELECT k FROM q_d WHERE k IS NOT NULL)) FROM results
UNION ALL SELECT 'results_constructor', count(*) FILTER (WHERE constructor_id IS NOT NULL AND lower(trim(constructor_id)) NOT IN (SELECT k FROM q_c WHERE k IS NOT NULL)) FROM results
UNION ALL SELECT 'races_circuit', count(*) FILTER (WHERE circuit_id IS NOT NULL AND lower(trim(circuit_id)) NOT IN (SELECT lower(trim(circuit_id)) FROM circuits WHERE circuit_id IS NOT NULL)) FROM races
UNION ALL SELECT 'standings_driver', count(*) FILTER (WHERE kind = 'driver' AND entity_id IS NOT NULL AND lower(trim(entity_id)) NOT IN (SELECT k FROM q_d WHERE k IS NOT NULL)) FROM standings
UNION ALL SELECT 'standings_constructor', count(*) FILTER (WHERE kind = 'constructor' AND entity_id IS NOT NULL AND lower(trim(entity_id)) NOT IN (SELECT k FROM q_c WHERE k IS NOT NULL)) FROM standings
UNION ALL SELECT 'cities_country', count(*) FILTER (WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM countries WHERE code IS NOT NULL)) FROM cities
UNION ALL SELECT 'cities_time_zone', count(*) FILTER (WHERE time_zone IS NOT NULL AND time_zone NOT IN (SELECT time_zone_id FROM time_zones WHERE time_zone_id IS NOT NULL)) FROM cities
UNION ALL SELECT 'airports_country', count(*) FILTER (WHERE iso_country IS NOT NULL AND trim(iso_country) NOT IN (SELECT code FROM countries WHERE code IS NOT NULL)) FROM airports
UNION ALL SELECT 'circuits_country', count(*) FILTER (WHERE country IS NOT NULL AND trim(country) NOT IN (SELECT trim(name) FROM countries WHERE name IS NOT NULL)) FROM circuits
UNION ALL SELECT 'drivers_nationality', count(*) FILTER (WHERE nationality IS NOT NULL AND lower(trim(nationality)) NOT IN (SELECT k FROM q_n WHERE k IS NOT NULL)) FROM drivers
UNION ALL SELECT 'constructors_nationality', count(*) FILTER (WHERE nationality IS NOT NULL AND lower(trim(nationality)) NOT IN (SELECT k FROM q_n WHERE k IS NOT NULL)) FROM constructors
