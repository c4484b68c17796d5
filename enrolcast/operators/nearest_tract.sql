-- Nearest tract point of each imputed home point, by brute force over all tracts.
WITH p AS (
    SELECT id,
           CASE WHEN students_home__latitude__s IS NULL OR isnan(students_home__latitude__s) THEN 40.776676
                ELSE students_home__latitude__s END AS latitude,
           CASE WHEN students_home__longitude__s IS NULL OR isnan(students_home__longitude__s) THEN -73.971321
                ELSE students_home__longitude__s END AS longitude
    FROM students),
d AS (
    SELECT p.id, p.latitude, p.longitude, t.boro_int, t.census_tract_int,
           row_number() OVER (PARTITION BY p.id ORDER BY sqrt((p.latitude - t.lat_orig) ^ 2 + (p.longitude - t.long_orig) ^ 2),
                              t.boro_int, t.census_tract_int) AS rn
    FROM p, tracts t)
SELECT id, latitude, longitude, boro_int, census_tract_int FROM d WHERE rn = 1
