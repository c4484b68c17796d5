-- Submitted, unarchived, eligible applications of the counted record types.
SELECT id, name, student__c, parent_contact__c, current_grade__c AS grade
FROM applications
WHERE status__c = 'Submitted' AND archived__c = FALSE AND recordtypeid <> '0127Q00000HbLx2QAF'
  AND (ineligibility_reason__c IS NULL OR ineligibility_reason__c NOT IN
       ('Age - Too Old', 'Test Application', 'Ineligible', 'Duplicate', 'Age - Too Young', 'No Proof'))
