SELECT geoname_id, name, ascii_name, latitude, longitude, country_code, time_zone, population FROM c_cities_final
