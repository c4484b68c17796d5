-- Applications with a grade that is present, not pre-kindergarten and not out of school.
SELECT id, current_grade__c AS grade FROM applications
WHERE current_grade__c IS NOT NULL AND current_grade__c NOT IN ('PK', 'Not In School')
