times AS (
  SELECT DISTINCT race_id, lower(trim(driver_id)) AS driver_ref, lower(trim(constructor_id)) AS constructor_ref,
         unnest([q1, q2, q3]) AS lap FROM qualifying
),
parsed AS (
  SELECT race_id, driver_ref, regexp_extract(replace(trim(lap), ',', '.'), '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', ['m', 's', 'f']) AS t
  FROM times
  WHERE driver_ref IN (SELECT driver_ref FROM c_drivers) AND constructor_ref IN (SELECT constructor_ref FROM c_constructors)
),
laps AS (
  SELECT circuit_ref, race_id, season, round, driver_ref,
         min((coalesce(try_cast(t.m AS bigint), 0) * 60 + t.s::bigint) * 1000 + t.f::bigint) AS best_ms
  FROM parsed JOIN c_races USING (race_id) WHERE t.f <> '' GROUP BY ALL
)
SELECT a.circuit_ref, race_id, a.season, a.round, driver_ref, best_ms,
       (SELECT min(b.best_ms) FROM laps b WHERE b.circuit_ref = a.circuit_ref AND (b.season, b.round) < (a.season, a.round)) - best_ms AS gain_ms,
       NOT EXISTS (SELECT 1 FROM laps b WHERE b.circuit_ref = a.circuit_ref AND (b.season, b.round) > (a.season, a.round)
                   AND b.best_ms < a.best_ms) AS is_current
FROM laps a
WHERE NOT EXISTS (SELECT 1 FROM laps b WHERE b.circuit_ref = a.circuit_ref AND (b.season, b.round) < (a.season, a.round)
                  AND b.best_ms <= a.best_ms)
  AND NOT EXISTS (SELECT 1 FROM laps b WHERE b.circuit_ref = a.circuit_ref AND b.season = a.season AND b.round = a.round
                  AND b.best_ms < a.best_ms)
