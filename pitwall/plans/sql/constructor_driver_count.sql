SELECT c.constructor_ref, c.name AS constructor_name, coalesce(h.drivers, 0) AS drivers
FROM c_constructors c
LEFT JOIN (SELECT constructor_ref, count(DISTINCT driver_ref) AS drivers FROM c_results GROUP BY 1) h
USING (constructor_ref)
