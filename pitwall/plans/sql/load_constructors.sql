SELECT constructor_ref, name, country_code, wikipedia_url FROM c_constructors
