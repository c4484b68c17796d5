-- Ordinal grade with elementary and grade-five bands.
WITH g AS (
    SELECT id, current_grade__c AS grade,
           CASE WHEN current_grade__c = 'K' THEN 0
                WHEN regexp_full_match(current_grade__c, '[0-9]{1,9}') THEN TRY_CAST(current_grade__c AS INTEGER) END AS scholar_grade
    FROM applications)
SELECT id, grade, scholar_grade,
       CASE WHEN scholar_grade BETWEEN 0 AND 4 THEN 1 ELSE 0 END AS es_school,
       CASE WHEN scholar_grade = 5 THEN 1 ELSE 0 END AS ms_school
FROM g
