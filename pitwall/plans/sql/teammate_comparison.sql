q_finish AS (
    SELECT season, race_id, constructor_ref, driver_ref, min(position_order) AS finish, coalesce(sum(points), 0) AS pts
    FROM c_entries GROUP BY ALL
)
SELECT a.season, a.constructor_ref, a.driver_ref AS driver_a, b.driver_ref AS driver_b, count(*) AS races,
       count(*) FILTER (a.finish < b.finish) AS a_ahead, count(*) FILTER (b.finish < a.finish) AS b_ahead,
       CAST(sum(a.pts) AS DECIMAL(12,2)) AS a_points, CAST(sum(b.pts) AS DECIMAL(12,2)) AS b_points
FROM q_finish a JOIN q_finish b
  ON a.race_id = b.race_id AND a.season = b.season AND a.constructor_ref = b.constructor_ref AND a.driver_ref < b.driver_ref
GROUP BY ALL
