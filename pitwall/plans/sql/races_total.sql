SELECT count(*) AS races FROM c_races
