-- One row per commute entry and school name carrying its code.
WITH e AS (SELECT boro_int, census_tract_int, unnest(commutes) AS c FROM tracts)
SELECT e.boro_int, e.census_tract_int, s.name AS school, e.c.time_walking_min AS time_walking_min,
       e.c.time_transit_min AS time_transit_min, e.c.time_driving_min AS time_driving_min
FROM e JOIN schools s ON s.commute_code = e.c.school
