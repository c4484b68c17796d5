-- Offers, enrolments and rate of the enriched training cohort by model school and grade.
WITH cohort AS (__ENRICH_TRAINING_COHORT__)
SELECT school, scholar_grade, count(*) AS offers, CAST(sum(yield) AS BIGINT) AS enrolments, sum(yield) / count(*) AS rate
FROM cohort GROUP BY school, scholar_grade
