SELECT w.constructor_ref, w.driver_ref, dn.driver_name, w.wins
FROM (SELECT constructor_ref, driver_ref, count(*) FILTER (WHERE position_order = 1) AS wins
      FROM c_results GROUP BY 1, 2) w
LEFT JOIN driver_names dn USING (driver_ref)
