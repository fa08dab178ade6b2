q_e AS (
    SELECT e.*, cn.circuit_name FROM c_entries e LEFT JOIN circuit_names cn USING (circuit_ref)
)
SELECT driver_ref, season, circuit_name, CAST(coalesce(sum(points), 0) AS DECIMAL(12,2)) AS points,
       count(*) FILTER (WHERE position_order = 1) AS wins, count(*) AS races
FROM q_e GROUP BY 1, 2, 3
