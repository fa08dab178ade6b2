SELECT race_id, season, round, race_name, race_date, race_time, circuit_ref FROM c_races
