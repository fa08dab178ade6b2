SELECT p.constructor_ref, n.constructor_name, p.driver_ref, dn.driver_name
FROM (SELECT DISTINCT constructor_ref, driver_ref FROM c_results) p
LEFT JOIN constructor_names n USING (constructor_ref)
LEFT JOIN driver_names dn USING (driver_ref)
