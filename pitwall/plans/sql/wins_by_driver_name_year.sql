q_first AS (
    SELECT given_name, family_name FROM c_drivers
    WHERE given_name IS NOT NULL AND family_name IS NOT NULL ORDER BY driver_ref LIMIT 1
),
q_who AS (
    SELECT min(d.driver_ref) AS driver_ref FROM c_drivers d, q_first f
    WHERE d.given_name = f.given_name AND d.family_name = f.family_name
)
SELECT w.driver_ref,
       (SELECT count(*) FROM c_entries e WHERE e.driver_ref = w.driver_ref AND e.position_order = 1) AS wins
FROM q_who w
