-- Current offers with no missing value in any column.
SELECT id, round_app_name, grade_applying_for, best_offer_rank FROM current_offers
WHERE id IS NOT NULL AND round_app_name IS NOT NULL AND app_date IS NOT NULL
  AND school_name_as_per_app_target_file_best_offer IS NOT NULL AND grade_applying_for IS NOT NULL
  AND students_home__latitude__s IS NOT NULL AND NOT isnan(students_home__latitude__s)
  AND students_home__longitude__s IS NOT NULL AND NOT isnan(students_home__longitude__s)
  AND parent_contact__c IS NOT NULL AND priority_group_verbiage__c IS NOT NULL
  AND best_offer_rank IS NOT NULL AND has_current_offer IS NOT NULL
