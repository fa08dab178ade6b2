SELECT geoname_id, name, ascii_name, latitude, longitude, feature_class, feature_code, country_code, time_zone, population
FROM c_cities
