-- Shared conform steps over the raw tables, written independently of the
-- Spark plans: text is trimmed (spaces only), refs compared trimmed and
-- lower-cased, numbers read leniently (decimal comma, [sign]digits[.digits]),
-- dates only as yyyy-M-d naming a real day.
WITH
c_countries AS (
    SELECT CAST(row_number() OVER (ORDER BY trim(code)) AS INTEGER) AS country_no,
           trim(code) AS code,
           nullif(trim(name), '') AS name,
           trim(continent) AS continent_code,
           CASE trim(continent) WHEN 'AF' THEN 'Africa' WHEN 'AN' THEN 'Antarctica' WHEN 'AS' THEN 'Asia'
                WHEN 'EU' THEN 'Europe' WHEN 'NA' THEN 'North America' WHEN 'OC' THEN 'Oceania'
                WHEN 'SA' THEN 'South America' END AS continent_name,
           nullif(trim(wikipedia_link), '') AS wikipedia_link
    FROM countries
    WHERE trim(code) <> ''
),
c_canon AS (
    SELECT trim(country_code) AS country_code,
           array_to_string(list_transform(string_split(min(lower(trim(nationality))), ' '),
                                          lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS nationality
    FROM nationality_map
    WHERE trim(country_code) <> ''
    GROUP BY 1
),
c_country_dim AS (
    SELECT c.*, n.nationality FROM c_countries c LEFT JOIN c_canon n ON n.country_code = c.code
),
c_nat AS (
    SELECT DISTINCT lower(trim(nationality)) AS nat_key, trim(country_code) AS country_code
    FROM nationality_map
    WHERE trim(country_code) IN (SELECT code FROM c_countries)
),
c_drivers AS (
    SELECT lower(trim(d.driver_id)) AS driver_ref,
           nullif(trim(d.given_name), '') AS given_name,
           nullif(trim(d.family_name), '') AS family_name,
           CASE WHEN regexp_full_match(trim(d.date_of_birth), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(trim(d.date_of_birth) AS DATE) END AS date_of_birth,
           n.country_code
    FROM drivers d LEFT JOIN c_nat n ON lower(trim(d.nationality)) = n.nat_key
    WHERE lower(trim(d.driver_id)) <> ''
),
c_constructors AS (
    SELECT lower(trim(c.constructor_id)) AS constructor_ref,
           nullif(trim(c.name), '') AS name,
           n.country_code,
           nullif(trim(c.wikipedia_url), '') AS wikipedia_url
    FROM constructors c LEFT JOIN c_nat n ON lower(trim(c.nationality)) = n.nat_key
    WHERE lower(trim(c.constructor_id)) <> ''
),
driver_names AS (
    SELECT lower(trim(driver_id)) AS driver_ref,
           min(CASE WHEN nullif(trim(given_name), '') IS NOT NULL AND nullif(trim(family_name), '') IS NOT NULL
                    THEN trim(given_name) || ' ' || trim(family_name) END) AS driver_name
    FROM drivers WHERE trim(driver_id) <> '' GROUP BY 1
),
constructor_names AS (
    SELECT lower(trim(constructor_id)) AS constructor_ref, min(trim(name)) AS constructor_name
    FROM constructors WHERE trim(constructor_id) <> '' GROUP BY 1
),
c_circuits AS (
    SELECT lower(trim(circuit_id)) AS circuit_ref, name, trim(name) AS circuit_name
    FROM circuits WHERE trim(circuit_id) <> ''
),
circuit_names AS (
    SELECT circuit_ref, min(circuit_name) AS circuit_name FROM c_circuits GROUP BY 1
),
c_races AS (
    SELECT race_id, CAST(season AS INTEGER) AS season, CAST(round AS INTEGER) AS round,
           nullif(trim(race_name), '') AS race_name,
           CASE WHEN regexp_full_match(trim(race_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(trim(race_date) AS DATE) END AS race_date,
           CASE WHEN regexp_full_match(regexp_replace(trim(race_time), '[Zz]$', ''),
                                       '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN regexp_replace(trim(race_time), '[Zz]$', '') END AS race_time,
           lower(trim(circuit_id)) AS circuit_ref
    FROM races
    WHERE lower(trim(circuit_id)) IN (SELECT circuit_ref FROM c_circuits)
),
c_seasons AS (
    SELECT CAST(year AS INTEGER) AS year, CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS season_no
    FROM (SELECT DISTINCT season AS year
          FROM (SELECT season FROM races UNION ALL SELECT season FROM standings)
          WHERE season IS NOT NULL)
),
c_results AS (
    SELECT race_id,
           lower(trim(driver_id)) AS driver_ref,
           lower(trim(constructor_id)) AS constructor_ref,
           TRY_CAST(round(CASE WHEN regexp_full_match(replace(trim(grid), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                               THEN TRY_CAST(replace(trim(grid), ',', '.') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS grid,
           nullif(trim(position), '') AS position,
           TRY_CAST(round(CASE WHEN regexp_full_match(replace(trim(position_order), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                               THEN TRY_CAST(replace(trim(position_order), ',', '.') AS DECIMAL(38,10)) END, 0) AS INTEGER)
               AS position_order,
           TRY_CAST(CASE WHEN regexp_full_match(replace(trim(points), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(replace(trim(points), ',', '.') AS DECIMAL(38,10)) END AS DECIMAL(10,2)) AS points,
           TRY_CAST(round(CASE WHEN regexp_full_match(replace(trim(laps), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                               THEN TRY_CAST(replace(trim(laps), ',', '.') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS laps,
           trim(status) AS status,
           received_at
    FROM (SELECT DISTINCT * FROM results)
    WHERE nullif(trim(status), '') IS NOT NULL
      AND race_id IN (SELECT race_id FROM c_races)
      AND lower(trim(driver_id)) IN (SELECT driver_ref FROM c_drivers)
      AND lower(trim(constructor_id)) IN (SELECT constructor_ref FROM c_constructors)
),
c_entries AS (
    SELECT e.*, r.season, r.round, r.race_name, r.race_date, r.circuit_ref
    FROM c_results e JOIN c_races r USING (race_id)
),
c_latest AS (
    SELECT max(year) AS season FROM c_seasons
),
c_cities AS (
    SELECT geoname_id, nullif(trim(name), '') AS name, nullif(trim(ascii_name), '') AS ascii_name,
           latitude, longitude, trim(feature_class) AS feature_class, trim(feature_code) AS feature_code,
           CASE WHEN country_code IN (SELECT code FROM c_countries) THEN country_code END AS country_code,
           CASE WHEN time_zone IN (SELECT time_zone_id FROM time_zones) THEN time_zone END AS time_zone,
           population
    FROM cities
),
c_dedup_map AS (
    SELECT geoname_id AS duplicate_id, keep_id, country_code, name, ascii_name
    FROM (SELECT *, first_value(geoname_id) OVER (
                      PARTITION BY country_code, lower(coalesce(ascii_name, name))
                      ORDER BY population DESC NULLS LAST, (latitude IS NULL OR longitude IS NULL) ASC,
                               geoname_id ASC) AS keep_id
          FROM c_cities WHERE country_code IS NOT NULL AND (name IS NOT NULL OR ascii_name IS NOT NULL))
    WHERE geoname_id <> keep_id
),
c_cities_final AS (
    SELECT * FROM c_cities WHERE geoname_id NOT IN (SELECT duplicate_id FROM c_dedup_map)
),
c_airports AS (
    SELECT id, nullif(trim(ident), '') AS ident, nullif(trim(type), '') AS type, trim(name) AS name,
           latitude_deg AS latitude, longitude_deg AS longitude, trim(iso_country) AS iso_country,
           municipality, iata_code
    FROM airports WHERE nullif(trim(ident), '') IS NOT NULL
),
c_variants AS (
    SELECT DISTINCT id, v AS variant
    FROM (SELECT id, unnest([trim(municipality),
                             trim(regexp_replace(municipality, '\s*\([^)]*\)', '', 'g')),
                             trim(split_part(municipality, ',', 1)),
                             trim(split_part(municipality, '/', 1))]) AS v
          FROM airports WHERE municipality IS NOT NULL)
    WHERE v <> ''
),
c_airport_city AS (
    SELECT id, geoname_id AS city_id
    FROM (SELECT a.id, c.geoname_id,
                 row_number() OVER (PARTITION BY a.id ORDER BY c.population DESC NULLS LAST, c.geoname_id) AS rn
          FROM c_airports a JOIN c_variants v USING (id)
          JOIN c_cities c ON c.country_code = a.iso_country AND (c.name = v.variant OR c.ascii_name = v.variant))
    WHERE rn = 1
),
c_airports_matched AS (
    SELECT a.*, m.city_id FROM c_airports a LEFT JOIN c_airport_city m USING (id)
),
c_airports_final AS (
    SELECT a.* REPLACE (coalesce(d.keep_id, a.city_id) AS city_id)
    FROM c_airports_matched a LEFT JOIN c_dedup_map d ON d.duplicate_id = a.city_id
),
c_circuits_conf AS (
    SELECT lower(trim(circuit_id)) AS circuit_ref, name,
           TRY_CAST(CASE WHEN regexp_full_match(replace(trim(lat), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(replace(trim(lat), ',', '.') AS DECIMAL(38,10)) END AS DECIMAL(10,7)) AS lat,
           TRY_CAST(CASE WHEN regexp_full_match(replace(trim(long), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(replace(trim(long), ',', '.') AS DECIMAL(38,10)) END AS DECIMAL(10,7)) AS lon,
           trim(locality) AS locality, trim(country) AS country
    FROM circuits WHERE trim(circuit_id) <> ''
),
c_circuit_city AS (
    SELECT circuit_ref, geoname_id AS city_id
    FROM (SELECT ci.circuit_ref, c.geoname_id,
                 row_number() OVER (PARTITION BY ci.circuit_ref ORDER BY
                     coalesce(c.name = ci.locality OR c.ascii_name = ci.locality, false) DESC,
                     power(c.latitude - CAST(ci.lat AS DOUBLE), 2) + power(c.longitude - CAST(ci.lon AS DOUBLE), 2)
                         ASC NULLS LAST,
                     c.population DESC NULLS LAST, c.geoname_id) AS rn
          FROM c_circuits_conf ci JOIN c_countries k ON k.name = ci.country
          JOIN c_cities c ON c.country_code = k.code)
    WHERE rn = 1
),
c_circuits_matched AS (
    SELECT ci.circuit_ref, ci.name, ci.lat, ci.lon, m.city_id
    FROM c_circuits_conf ci LEFT JOIN c_circuit_city m USING (circuit_ref)
),
c_circuits_final AS (
    SELECT a.* REPLACE (coalesce(d.keep_id, a.city_id) AS city_id)
    FROM c_circuits_matched a LEFT JOIN c_dedup_map d ON d.duplicate_id = a.city_id
)
