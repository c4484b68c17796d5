-- Commute time from each student's nearest tract to the school of their best offer (outliers and gaps to 30).
WITH p AS (
    SELECT id, best_ever_cy_assignment__c AS offer_ref,
           CASE WHEN students_home__latitude__s IS NULL OR isnan(students_home__latitude__s) THEN 40.776676
                ELSE students_home__latitude__s END AS latitude,
           CASE WHEN students_home__longitude__s IS NULL OR isnan(students_home__longitude__s) THEN -73.971321
                ELSE students_home__longitude__s END AS longitude
    FROM students),
nearest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT p.*, t.boro_int, t.census_tract_int,
               row_number() OVER (PARTITION BY p.id ORDER BY sqrt((p.latitude - t.lat_orig) ^ 2 + (p.longitude - t.long_orig) ^ 2),
                                  t.boro_int, t.census_tract_int) AS rn
        FROM p, tracts t) WHERE rn = 1),
named AS (
    SELECT n.*, sch.name AS school FROM nearest n
    LEFT JOIN offers o ON o.id = n.offer_ref LEFT JOIN schools sch ON sch.id = o.account_school__c),
e AS (SELECT boro_int, census_tract_int, unnest(commutes) AS c FROM tracts),
m AS (
    SELECT e.boro_int AS mb, e.census_tract_int AS mt, s.name AS ms,
           least(CASE WHEN regexp_full_match(e.c.time_walking_min, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                      THEN TRY_CAST(e.c.time_walking_min AS DOUBLE) END,
                 CASE WHEN regexp_full_match(e.c.time_transit_min, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                      THEN TRY_CAST(e.c.time_transit_min AS DOUBLE) END) AS ct
    FROM e JOIN schools s ON s.commute_code = e.c.school)
SELECT id, boro_int, census_tract_int, school, CASE WHEN m.ct IS NULL OR m.ct > 120 THEN 30.0 ELSE m.ct END AS commute_time
FROM named LEFT JOIN m ON m.mb = named.boro_int AND m.mt = named.census_tract_int AND m.ms = named.school
