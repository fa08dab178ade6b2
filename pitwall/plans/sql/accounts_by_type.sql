q_all AS (
    SELECT 'admin' AS login, 'Admin' AS account_type
    UNION SELECT constructor_ref || '_c', 'Escuderia' FROM c_constructors
    UNION SELECT driver_ref || '_d', 'Piloto' FROM c_drivers
)
SELECT account_type, count(*) AS accounts FROM q_all GROUP BY 1
