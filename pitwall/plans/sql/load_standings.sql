q_keys AS (
    SELECT 'driver' AS kind, driver_ref AS entity_ref FROM c_drivers
    UNION SELECT 'constructor', constructor_ref FROM c_constructors
)
SELECT s.kind, CAST(s.season AS INTEGER) AS season, CAST(s.round AS INTEGER) AS round,
       lower(trim(s.entity_id)) AS entity_ref,
       TRY_CAST(round(CASE WHEN regexp_full_match(replace(trim(s.position), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                           THEN TRY_CAST(replace(trim(s.position), ',', '.') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS position,
       TRY_CAST(CASE WHEN regexp_full_match(replace(trim(s.points), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                     THEN TRY_CAST(replace(trim(s.points), ',', '.') AS DECIMAL(38,10)) END AS DECIMAL(10,2)) AS points,
       TRY_CAST(round(CASE WHEN regexp_full_match(replace(trim(s.wins), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                           THEN TRY_CAST(replace(trim(s.wins), ',', '.') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS wins,
       (k.entity_ref IS NOT NULL) AS linked
FROM (SELECT DISTINCT * FROM standings) s
LEFT JOIN q_keys k ON k.kind = s.kind AND k.entity_ref = lower(trim(s.entity_id))
