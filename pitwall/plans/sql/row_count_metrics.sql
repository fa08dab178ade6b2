q AS (
    SELECT (SELECT count(*) FROM c_countries) AS countries, (SELECT count(*) FROM c_drivers) AS drivers,
           (SELECT count(*) FROM c_constructors) AS constructors, (SELECT count(*) FROM cities) AS cities,
           (SELECT count(*) FROM airports WHERE trim(ident) <> '') AS airports,
           (SELECT count(*) FROM c_circuits_conf) AS circuits, (SELECT count(*) FROM c_dedup_map) AS dups
)
SELECT countries AS countries_before, drivers AS drivers_before, constructors AS constructors_before,
       cities AS cities_before, airports AS airports_before, circuits AS circuits_before,
       countries AS countries_after, drivers AS drivers_after, constructors AS constructors_after,
       cities - dups AS cities_after, airports AS airports_after, circuits AS circuits_after,
       dups AS city_duplicates_treated
FROM q
