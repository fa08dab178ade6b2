SELECT (SELECT count(*) FROM c_drivers) AS drivers, (SELECT count(*) FROM c_constructors) AS constructors,
       (SELECT count(*) FROM c_seasons) AS seasons
