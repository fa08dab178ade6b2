SELECT p.driver_ref, dn.driver_name, p.poles
FROM (SELECT driver_ref, count(*) AS poles FROM c_results WHERE grid = 1 GROUP BY 1) p
LEFT JOIN driver_names dn USING (driver_ref)
