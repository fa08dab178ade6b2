SELECT 'airport' AS entity, CAST(a.id AS VARCHAR) AS entity_key, d.duplicate_id AS city_before, d.keep_id AS city_after
FROM c_airports_matched a JOIN c_dedup_map d ON d.duplicate_id = a.city_id
UNION ALL
SELECT 'circuit', c.circuit_ref, d.duplicate_id, d.keep_id
FROM c_circuits_matched c JOIN c_dedup_map d ON d.duplicate_id = c.city_id
