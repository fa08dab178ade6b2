SELECT count(*) AS dropped_races FROM races
WHERE lower(trim(circuit_id)) NOT IN (SELECT circuit_ref FROM c_circuits) OR circuit_id IS NULL
