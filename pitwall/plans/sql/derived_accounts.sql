q_all AS (
    SELECT 'admin' AS login, 'Admin' AS account_type, NULL AS owner_ref
    UNION ALL SELECT constructor_ref || '_c', 'Escuderia', constructor_ref FROM c_constructors
    UNION ALL SELECT driver_ref || '_d', 'Piloto', driver_ref FROM c_drivers
),
q_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY login ORDER BY owner_ref NULLS FIRST) AS rn FROM q_all
)
SELECT login, account_type, owner_ref FROM q_ranked WHERE rn = 1
