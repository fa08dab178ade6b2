SELECT 'drivers' AS entity_type, count(*) AS total_records, count(*) FILTER (WHERE country_code IS NULL) AS records_without_country
FROM c_drivers
UNION ALL
SELECT 'constructors', count(*), count(*) FILTER (WHERE country_code IS NULL) FROM c_constructors
