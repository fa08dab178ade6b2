q_keys AS (
    SELECT 'driver' AS kind, driver_ref AS entity_ref FROM c_drivers
    UNION SELECT 'constructor', constructor_ref FROM c_constructors
),
q_standings AS (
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
),
q_entities AS (
    SELECT 'driver' AS kind, driver_ref AS entity_ref, season, round, points, position_order FROM c_entries
    UNION ALL SELECT 'constructor', constructor_ref, season, round, points, position_order FROM c_entries
),
q_earned AS (
    SELECT s.kind, s.season, s.round, s.entity_ref, sum(e.points) AS points, count(*) FILTER (e.position_order = 1) AS wins
    FROM (SELECT DISTINCT kind, season, round, entity_ref FROM q_standings) s
    JOIN q_entities e ON e.kind = s.kind AND e.entity_ref = s.entity_ref AND e.season = s.season AND e.round <= s.round
    GROUP BY ALL
)
SELECT s.kind, s.season, s.round, s.entity_ref, s.points AS published_points,
       CAST(coalesce(e.points, 0) AS DECIMAL(14,2)) AS computed_points,
       CAST(s.points - coalesce(e.points, 0) AS DECIMAL(14,2)) AS points_diff, s.wins AS published_wins,
       coalesce(e.wins, 0) AS computed_wins, s.wins - coalesce(e.wins, 0) AS wins_diff
FROM q_standings s LEFT JOIN q_earned e USING (kind, season, round, entity_ref)
WHERE s.linked
