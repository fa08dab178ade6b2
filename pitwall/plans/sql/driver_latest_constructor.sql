q_ranked AS (
    SELECT e.driver_ref, e.constructor_ref, n.constructor_name, e.season,
           row_number() OVER (PARTITION BY e.driver_ref
                              ORDER BY e.season DESC, e.race_date DESC NULLS LAST, e.round DESC,
                                       n.constructor_name ASC NULLS FIRST, e.constructor_ref ASC) AS rn
    FROM c_entries e LEFT JOIN constructor_names n USING (constructor_ref)
)
SELECT driver_ref, constructor_ref, constructor_name, season FROM q_ranked WHERE rn = 1
