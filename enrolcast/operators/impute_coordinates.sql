-- Home point with NULL or NaN coordinates replaced by the default point.
SELECT id,
       CASE WHEN students_home__latitude__s IS NULL OR isnan(students_home__latitude__s) THEN 40.776676
            ELSE students_home__latitude__s END AS latitude,
       CASE WHEN students_home__longitude__s IS NULL OR isnan(students_home__longitude__s) THEN -73.971321
            ELSE students_home__longitude__s END AS longitude
FROM students
