-- Accepted students matched to student contact, eligible application and accepted offer.
WITH s AS (SELECT id, best_ever_cy_assignment__c AS offer_ref FROM students
           WHERE best_ever_cy_assignment_status__c = 'Accepted' AND archived__c = FALSE),
sc AS (SELECT DISTINCT org_specific_id__c AS esd_id, student__c AS student FROM contacts),
a AS (SELECT id, name, student__c, parent_contact__c, current_grade__c AS grade FROM applications
      WHERE status__c = 'Submitted' AND archived__c = FALSE AND recordtypeid <> '0127Q00000HbLx2QAF'
        AND (ineligibility_reason__c IS NULL OR ineligibility_reason__c NOT IN
             ('Age - Too Old', 'Test Application', 'Ineligible', 'Duplicate', 'Age - Too Young', 'No Proof'))),
o AS (SELECT id, round_application__c, account_school__c, offer_date__c,
             min(offer_date__c) OVER (PARTITION BY round_application__c) AS first_offer_date FROM offers)
SELECT s.id AS student_id, sc.esd_id, a.id AS application_id, a.name AS application_name,
       a.parent_contact__c AS parent_id, a.grade, o.id AS offer_id, o.account_school__c, o.offer_date__c,
       o.first_offer_date
FROM s JOIN sc ON s.id = sc.student JOIN a ON s.id = a.student__c
JOIN o ON o.id = s.offer_ref AND o.round_application__c = a.id
