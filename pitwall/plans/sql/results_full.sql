SELECT e.race_id, e.season, e.round, e.race_name, e.race_date, e.circuit_ref, cn.circuit_name,
       e.driver_ref,
       CASE WHEN d.given_name IS NOT NULL AND d.family_name IS NOT NULL THEN d.given_name || ' ' || d.family_name END
           AS driver_name,
       dc.name AS driver_country, e.constructor_ref, c.name AS constructor_name, cc.name AS constructor_country,
       e.grid, e.position, e.position_order, e.points, e.laps, e.status
FROM c_entries e
LEFT JOIN circuit_names cn USING (circuit_ref)
JOIN c_drivers d USING (driver_ref)
LEFT JOIN c_countries dc ON dc.code = d.country_code
JOIN c_constructors c USING (constructor_ref)
LEFT JOIN c_countries cc ON cc.code = c.country_code
