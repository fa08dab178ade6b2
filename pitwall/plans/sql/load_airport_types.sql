SELECT DISTINCT trim(type) AS type FROM airports WHERE nullif(trim(type), '') IS NOT NULL
