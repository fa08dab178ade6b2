SELECT p.season, p.constructor_ref, n.constructor_name, p.total_points
FROM (SELECT season, constructor_ref, CAST(sum(points) AS DECIMAL(12,2)) AS total_points
      FROM c_entries WHERE season = (SELECT season FROM c_latest) GROUP BY 1, 2) p
LEFT JOIN constructor_names n USING (constructor_ref)
