q_keys AS (
    SELECT 'driver' AS kind, driver_ref AS entity_ref FROM c_drivers
    UNION SELECT 'constructor', constructor_ref FROM c_constructors
)
SELECT s.kind, count(*) AS rows, count(*) FILTER (WHERE k.entity_ref IS NULL) AS orphan_rows
FROM (SELECT DISTINCT * FROM standings) s
LEFT JOIN q_keys k ON k.kind = s.kind AND k.entity_ref = lower(trim(s.entity_id))
GROUP BY 1
