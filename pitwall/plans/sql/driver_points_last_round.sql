q_st AS (
    SELECT kind, season, round, lower(trim(entity_id)) AS entity_ref,
           TRY_CAST(CASE WHEN regexp_full_match(replace(trim(points), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(replace(trim(points), ',', '.') AS DECIMAL(38,10)) END AS DECIMAL(10,2)) AS points
    FROM (SELECT DISTINCT * FROM standings)
),
q_last AS (SELECT season, max(round) AS round FROM q_st GROUP BY 1)
SELECT s.season, s.entity_ref AS driver_ref, dn.driver_name, s.points
FROM q_st s JOIN q_last l USING (season, round)
JOIN driver_names dn ON dn.driver_ref = s.entity_ref
WHERE s.kind = 'driver'
