-- Enrolment rate by marketing channel; reads the training cohort defined in training_basetable.sql.
WITH cohort AS (__TRAINING_BASETABLE__)
SELECT utm_source_bucketing, count(*) AS offers, CAST(sum(yield) AS BIGINT) AS enrolments, sum(yield) / count(*) AS rate
FROM cohort GROUP BY utm_source_bucketing
