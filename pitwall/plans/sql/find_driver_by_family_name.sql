q_d AS (
    SELECT d.* FROM c_drivers d
    WHERE d.driver_ref IN (SELECT driver_ref FROM c_results WHERE constructor_ref = 'scuderia_valcor')
),
q_param AS (SELECT min(family_name) AS fam FROM q_d WHERE family_name IS NOT NULL)
SELECT DISTINCT
       CASE WHEN d.given_name IS NOT NULL AND d.family_name IS NOT NULL THEN d.given_name || ' ' || d.family_name END
           AS driver_name,
       d.date_of_birth, coalesce(k.nationality, k.name) AS nationality
FROM q_d d LEFT JOIN c_country_dim k ON k.code = d.country_code
WHERE lower(d.family_name) = lower(trim((SELECT fam FROM q_param)))
