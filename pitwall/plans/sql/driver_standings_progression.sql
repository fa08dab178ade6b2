q_st AS (
    SELECT kind, season, round, lower(trim(entity_id)) AS entity_ref,
           TRY_CAST(round(CASE WHEN regexp_full_match(replace(trim(position), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                               THEN TRY_CAST(replace(trim(position), ',', '.') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS position,
           TRY_CAST(CASE WHEN regexp_full_match(replace(trim(points), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(replace(trim(points), ',', '.') AS DECIMAL(38,10)) END AS DECIMAL(10,2)) AS points,
           TRY_CAST(round(CASE WHEN regexp_full_match(replace(trim(wins), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                               THEN TRY_CAST(replace(trim(wins), ',', '.') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS wins
    FROM (SELECT DISTINCT * FROM standings)
)
SELECT s.season, s.round, s.entity_ref AS driver_ref, dn.driver_name, s.position, s.points, s.wins
FROM q_st s JOIN driver_names dn ON dn.driver_ref = s.entity_ref
WHERE s.kind = 'driver'
