SELECT r.season, r.race_id, r.round, r.race_name, cn.circuit_name, r.race_date, r.race_time, l.max_laps
FROM c_races r
JOIN (SELECT race_id, max(laps) AS max_laps FROM c_entries
      WHERE season = (SELECT season FROM c_latest) GROUP BY 1) l USING (race_id)
LEFT JOIN circuit_names cn USING (circuit_ref)
