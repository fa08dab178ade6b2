"""pitwall: Spark jobs for racing results joined to a world gazetteer.

Raw feeds (results, races, drivers, constructors, standings, circuits,
countries, cities, airports, time zones) are cleaned without failing on bad
values, conformed into a dimensional model, matched to places by name and
distance, de-duplicated, and served as reports, dashboards and validated
ingest, all as Spark DataFrame plans.
"""
