SELECT country_no, code, name FROM c_countries ORDER BY name NULLS LAST, code
