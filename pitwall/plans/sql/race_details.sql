SELECT r.race_id, cn.circuit_name, r.race_name, r.season, l.max_laps, coalesce(l.drivers, 0) AS drivers
FROM c_races r
LEFT JOIN (SELECT race_id, max(laps) AS max_laps, count(DISTINCT driver_ref) AS drivers
           FROM c_results GROUP BY 1) l USING (race_id)
LEFT JOIN circuit_names cn USING (circuit_ref)
