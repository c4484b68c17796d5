-- Open offers at run date 2024-04-10 with imputed point, nearest tract (brute force), commute time and model school.
WITH base AS (__SCORING_BASETABLE__),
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
    FROM e JOIN schools s ON s.commute_code = e.c.school)
SELECT individual__c, round_app_id, round_app_name, application_date, accepted_school, grade,
       students_home__latitude__s, students_home__longitude__s, address, city__c, zip_code__c, gender__c,
       how_did_you_hear_about_us__c, parent_id, parent_uuid, preference_structure_verbiage, program_rank,
       summer_intensive, days_since_offer, accepted_first_rank, had_enrolled_sib,
       CASE WHEN ends_with(accepted_school, ' Middle School') OR accepted_school = 'HA Mossy Ford MS' THEN 'Non-Ozone MS'
            ELSE accepted_school END AS school,
       grade AS scholar_grade, latitude, longitude, boro_int, census_tract_int,
       CASE WHEN m.ct IS NULL OR m.ct > 120 THEN 30.0 ELSE m.ct END AS commute_time
FROM nearest n LEFT JOIN m ON m.mb = n.boro_int AND m.mt = n.census_tract_int AND m.ms = n.accepted_school
