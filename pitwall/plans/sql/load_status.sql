SELECT DISTINCT trim(status) AS status FROM results WHERE nullif(trim(status), '') IS NOT NULL
