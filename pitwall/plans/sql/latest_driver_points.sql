q_ranked AS (
    SELECT e.driver_ref, n.constructor_name,
           row_number() OVER (PARTITION BY e.driver_ref
                              ORDER BY e.season DESC, e.race_date DESC NULLS LAST, e.round DESC,
                                       n.constructor_name ASC NULLS FIRST, e.constructor_ref ASC) AS rn
    FROM c_entries e LEFT JOIN constructor_names n USING (constructor_ref)
),
q_points AS (
    SELECT season, driver_ref, CAST(sum(points) AS DECIMAL(12,2)) AS total_points
    FROM c_entries WHERE season = (SELECT season FROM c_latest) GROUP BY 1, 2
)
SELECT p.season, p.driver_ref, dn.driver_name, r.constructor_name AS latest_constructor, p.total_points
FROM q_points p
LEFT JOIN driver_names dn USING (driver_ref)
LEFT JOIN (SELECT * FROM q_ranked WHERE rn = 1) r USING (driver_ref)
