-- The enriched training cohort, as read back from its CSV snapshot.
SELECT * FROM (__ENRICH_TRAINING_COHORT__)
