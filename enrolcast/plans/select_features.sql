-- Production predictors, target and row key of the enriched training cohort.
WITH cohort AS (__ENRICH_TRAINING_COHORT__)
SELECT id, scholar_grade, school, days_since_offer, accepted_first_rank, had_enrolled_sib, commute_time,
       summer_intensive, yield
FROM cohort
