SELECT code, name, continent_name FROM c_countries WHERE length(name) <= 15 AND continent_name IS NOT NULL
