q_all AS (
    SELECT 'admin' AS login, 'Admin' AS account_type, NULL AS owner_ref
    UNION ALL SELECT constructor_ref || '_c', 'Escuderia', constructor_ref FROM c_constructors
    UNION ALL SELECT driver_ref || '_d', 'Piloto', driver_ref FROM c_drivers
),
q_acc AS (
    SELECT login, account_type, owner_ref FROM (
        SELECT *, row_number() OVER (PARTITION BY login ORDER BY owner_ref NULLS FIRST) AS rn FROM q_all)
    WHERE rn = 1
)
SELECT a.login, a.account_type,
       CASE a.account_type
           WHEN 'Admin' THEN 'Administrador'
           WHEN 'Escuderia' THEN (SELECT min(c.name) FROM c_constructors c WHERE c.constructor_ref = a.owner_ref)
           WHEN 'Piloto' THEN (SELECT min(CASE WHEN d.given_name IS NOT NULL AND d.family_name IS NOT NULL
                                               THEN d.given_name || ' ' || d.family_name END)
                               FROM c_drivers d WHERE d.driver_ref = a.owner_ref)
       END AS display_name
FROM q_acc a
