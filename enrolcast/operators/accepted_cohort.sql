-- Accepted, unarchived students with imputed home point.
SELECT id,
       CASE WHEN students_home__latitude__s IS NULL OR isnan(students_home__latitude__s) THEN 40.776676
            ELSE students_home__latitude__s END AS students_home__latitude__s,
       CASE WHEN students_home__longitude__s IS NULL OR isnan(students_home__longitude__s) THEN -73.971321
            ELSE students_home__longitude__s END AS students_home__longitude__s,
       best_ever_cy_assignment__c, best_ever_cy_assignment_rank__c AS accepted_first_rank,
       free_uniform_order_date__c AS uniform_ordered_date, is_english_language_learner__c AS ell_status,
       is_homeless__c AS homeless_status, survey_representative_first_name__c AS recruiter_first_name,
       survey_representative_last_name__c AS recruiter_last_name
FROM students
WHERE best_ever_cy_assignment_status__c = 'Accepted' AND archived__c = FALSE
