SELECT driver_ref, given_name, family_name, date_of_birth, country_code FROM c_drivers
