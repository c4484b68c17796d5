-- Open offers as the 21-column scoring table at run date 2024-04-10.
SELECT CAST(NULL AS VARCHAR) AS individual__c, id AS round_app_id, round_app_name, app_date AS application_date,
       'HA ' || school_name_as_per_app_target_file_best_offer AS accepted_school, grade_applying_for AS grade,
       students_home__latitude__s, students_home__longitude__s,
       CAST(NULL AS VARCHAR) AS address, CAST(NULL AS VARCHAR) AS city__c, CAST(NULL AS VARCHAR) AS zip_code__c,
       CAST(NULL AS VARCHAR) AS gender__c, CAST(NULL AS VARCHAR) AS how_did_you_hear_about_us__c,
       parent_contact__c AS parent_id, CAST(NULL AS VARCHAR) AS parent_uuid,
       priority_group_verbiage__c AS preference_structure_verbiage, best_offer_rank AS program_rank,
       CASE WHEN grade_applying_for IN ('4', '5', '6') THEN 1 ELSE 0 END AS summer_intensive,
       CAST(date_diff('day', DATE '2024-04-04', DATE '2024-04-10') AS INTEGER) AS days_since_offer,
       CASE WHEN best_offer_rank = 1 THEN 1 ELSE 0 END AS accepted_first_rank,
       CASE WHEN priority_group_verbiage__c IN ('Sibling Attending Same School', 'Sibling Attending Co-Located School',
                                               'Child of Staff') THEN 1 ELSE 0 END AS had_enrolled_sib
FROM current_offers WHERE has_current_offer = TRUE
