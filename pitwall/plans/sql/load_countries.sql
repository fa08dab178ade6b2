SELECT country_no, code, name, continent_code, continent_name, nationality, wikipedia_link FROM c_country_dim
