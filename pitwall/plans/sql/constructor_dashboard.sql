SELECT c.constructor_ref, c.name AS constructor_name,
       coalesce(a.wins, 0) AS wins, coalesce(a.drivers, 0) AS drivers,
       CAST(a.first_season AS INTEGER) AS first_season, CAST(a.last_season AS INTEGER) AS last_season
FROM c_constructors c
LEFT JOIN (SELECT constructor_ref, count(*) FILTER (WHERE position_order = 1) AS wins,
                  count(DISTINCT driver_ref) AS drivers, min(season) AS first_season, max(season) AS last_season
           FROM c_entries GROUP BY 1) a USING (constructor_ref)
