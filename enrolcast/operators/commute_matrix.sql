-- Faster of walking and transit minutes per tract and school name.
WITH e AS (SELECT boro_int, census_tract_int, unnest(commutes) AS c FROM tracts),
x AS (
    SELECT e.boro_int, e.census_tract_int, s.name AS school,
           CASE WHEN regexp_full_match(e.c.time_walking_min, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(e.c.time_walking_min AS DOUBLE) END AS w,
           CASE WHEN regexp_full_match(e.c.time_transit_min, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(e.c.time_transit_min AS DOUBLE) END AS t
    FROM e JOIN schools s ON s.commute_code = e.c.school)
SELECT boro_int, census_tract_int, school,
       CASE WHEN w IS NULL THEN t WHEN t IS NULL THEN w ELSE least(w, t) END AS commute_time
FROM x
