SELECT a.season, a.constructor_ref, n.constructor_name, a.total_points, a.wins, a.entries
FROM (SELECT season, constructor_ref, CAST(sum(points) AS DECIMAL(12,2)) AS total_points,
             count(*) FILTER (WHERE position_order = 1) AS wins, count(*) AS entries
      FROM c_entries GROUP BY 1, 2) a
LEFT JOIN constructor_names n USING (constructor_ref)
