q_race AS (
    SELECT cn.circuit_name, l.max_laps AS race_laps
    FROM c_races r
    LEFT JOIN (SELECT race_id, max(laps) AS max_laps FROM c_results GROUP BY 1) l USING (race_id)
    LEFT JOIN circuit_names cn USING (circuit_ref)
),
q_agg AS (
    SELECT circuit_name, count(*) AS races, min(race_laps) AS min_laps, max(race_laps) AS max_laps,
           sum(race_laps) AS s, count(race_laps) AS n
    FROM q_race GROUP BY 1
)
SELECT circuit_name, races, min_laps,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS DECIMAL(14,2)) END AS avg_laps,
       max_laps
FROM q_agg
