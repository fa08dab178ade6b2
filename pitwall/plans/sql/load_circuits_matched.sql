SELECT circuit_ref, name, lat, lon, city_id FROM c_circuits_matched
