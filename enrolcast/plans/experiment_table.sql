-- Complete-case numeric table of the alternative models at 2023-04-11 (schools not collapsed, gaps kept).
WITH base AS (SELECT * FROM (__TRAINING_BASETABLE__) WHERE grade IS NOT NULL AND grade NOT IN ('PK', 'Not In School')),
p AS (SELECT *, row_number() OVER () AS __row,
             CASE WHEN students_home__latitude__s IS NULL OR isnan(students_home__latitude__s) THEN 40.776676
                  ELSE students_home__latitude__s END AS latitude,
             CASE WHEN students_home__longitude__s IS NULL OR isnan(students_home__longitude__s) THEN -73.971321
                  ELSE students_home__longitude__s END AS longitude
      FROM base),
nearest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT p.*, t.boro_int, t.census_tract_int,
               row_number() OVER (PARTITION BY p.__row ORDER BY sqrt((p.latitude - t.lat_orig) ^ 2 + (p.longitude - t.long_orig) ^ 2),
                                  t.boro_int, t.census_tract_int) AS rn
        FROM p, tracts t) WHERE rn = 1),
e AS (SELECT boro_int, census_tract_int, unnest(commutes) AS c FROM tracts),
m AS (
    SELECT e.boro_int AS mb, e.census_tract_int AS mt, s.name AS ms,
           least(CASE WHEN regexp_full_match(e.c.time_walking_min, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                      THEN TRY_CAST(e.c.time_walking_min AS DOUBLE) END,
                 CASE WHEN regexp_full_match(e.c.time_transit_min, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                      THEN TRY_CAST(e.c.time_transit_min AS DOUBLE) END) AS ct
    FROM e JOIN schools s ON s.commute_code = e.c.school),
x AS (
    SELECT n.*,
           CASE WHEN m.ct > 120 THEN 30.0 ELSE m.ct END AS commute_time,
           CASE WHEN grade = 'K' THEN 0 WHEN regexp_full_match(grade, '[0-9]{1,9}') THEN TRY_CAST(grade AS INTEGER) END AS sg
    FROM nearest n LEFT JOIN m ON m.mb = n.boro_int AND m.mt = n.census_tract_int AND m.ms = n.accepted_school),
y AS (
    SELECT id, 1 AS intercept, yield, uniform_ordered, accepted_first_rank, had_enrolled_sib, ell_status, homeless_status,
           CASE WHEN sg BETWEEN 0 AND 4 THEN 1 ELSE 0 END AS es_school, CASE WHEN sg = 5 THEN 1 ELSE 0 END AS ms_school,
           orientation_rsvp, virtual_event_attended, in_person_event_attended, sg AS scholar_grade, commute_time,
           CASE WHEN commute_time > 0 THEN ln(commute_time) END AS log_commute,
           CASE WHEN commute_time > 0 THEN pow(ln(commute_time), 2) END AS log_commute_square,
           CASE WHEN commute_time > 0 THEN pow(ln(commute_time), 3) END AS log_commute_third,
           accepted_school AS school, utm_source_bucketing
    FROM x)
SELECT * FROM y
WHERE scholar_grade IS NOT NULL AND commute_time IS NOT NULL AND log_commute IS NOT NULL AND school IS NOT NULL
  AND utm_source_bucketing IS NOT NULL
