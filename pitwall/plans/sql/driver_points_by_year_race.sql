q_e AS (
    SELECT e.*, cn.circuit_name FROM c_entries e LEFT JOIN circuit_names cn USING (circuit_ref)
),
q_season AS (
    SELECT driver_ref, season, CAST(coalesce(sum(points), 0) AS DECIMAL(12,2)) AS season_points
    FROM q_e GROUP BY 1, 2
),
q_race AS (
    SELECT driver_ref, season, race_id, round, race_name, circuit_name,
           CAST(sum(points) AS DECIMAL(12,2)) AS race_points
    FROM q_e WHERE points > 0 GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT s.driver_ref, s.season, s.season_points, r.race_id, r.round, r.race_name, r.circuit_name, r.race_points
FROM q_season s LEFT JOIN q_race r USING (driver_ref, season)
