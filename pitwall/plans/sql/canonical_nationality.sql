SELECT country_code, nationality FROM c_canon
