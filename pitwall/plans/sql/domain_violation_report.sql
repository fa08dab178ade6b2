q AS (
    SELECT 'countries_name_len' AS rule, count(*) FILTER (WHERE length(nullif(trim(name), '')) > 150) AS violations FROM countries
    UNION ALL SELECT 'cities_name_len', count(*) FILTER (WHERE length(nullif(trim(name), '')) > 255) FROM cities
    UNION ALL SELECT 'cities_ascii_name_len', count(*) FILTER (WHERE length(nullif(trim(ascii_name), '')) > 255) FROM cities
    UNION ALL SELECT 'airports_ident_len', count(*) FILTER (WHERE length(nullif(trim(ident), '')) > 20) FROM airports
    UNION ALL SELECT 'airports_name_len', count(*) FILTER (WHERE length(nullif(trim(name), '')) > 255) FROM airports
    UNION ALL SELECT 'circuits_ref_len', count(*) FILTER (WHERE length(nullif(trim(circuit_id), '')) > 100) FROM circuits
    UNION ALL SELECT 'circuits_name_len', count(*) FILTER (WHERE length(nullif(trim(name), '')) > 255) FROM circuits
    UNION ALL SELECT 'constructors_name_required', count(*) FILTER (WHERE nullif(trim(name), '') IS NULL) FROM constructors
    UNION ALL SELECT 'constructors_name_len', count(*) FILTER (WHERE length(nullif(trim(name), '')) > 255) FROM constructors
    UNION ALL SELECT 'drivers_given_required', count(*) FILTER (WHERE nullif(trim(given_name), '') IS NULL) FROM drivers
    UNION ALL SELECT 'drivers_family_required', count(*) FILTER (WHERE nullif(trim(family_name), '') IS NULL) FROM drivers
    UNION ALL SELECT 'drivers_given_len', count(*) FILTER (WHERE length(nullif(trim(given_name), '')) > 255) FROM drivers
    UNION ALL SELECT 'drivers_family_len', count(*) FILTER (WHERE length(nullif(trim(family_name), '')) > 255) FROM drivers
    UNION ALL SELECT 'drivers_ref_len', count(*) FILTER (WHERE length(nullif(trim(driver_id), '')) > 255) FROM drivers
    UNION ALL SELECT 'races_name_len', count(*) FILTER (WHERE length(nullif(trim(race_name), '')) > 255) FROM races
)
SELECT rule, violations FROM q WHERE violations > 0
