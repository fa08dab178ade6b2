SELECT id, ident, type, name, latitude, longitude, iso_country, municipality, city_id FROM c_airports_matched
