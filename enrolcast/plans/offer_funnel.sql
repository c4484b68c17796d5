-- Offers to eligible applications by what became of them.
WITH a AS (SELECT id, student__c, current_grade__c AS grade FROM applications
      WHERE status__c = 'Submitted' AND archived__c = FALSE AND recordtypeid <> '0127Q00000HbLx2QAF'
        AND (ineligibility_reason__c IS NULL OR ineligibility_reason__c NOT IN
             ('Age - Too Old', 'Test Application', 'Ineligible', 'Duplicate', 'Age - Too Young', 'No Proof'))),
j AS (SELECT s.id AS student, o.id AS offer, c.org_specific_id__c IN (SELECT sa_scholar_id FROM (__RETENTION_LABEL__)) AS enrolled
      FROM students s JOIN contacts c ON c.student__c = s.id JOIN a ON a.student__c = s.id
      JOIN offers o ON o.id = s.best_ever_cy_assignment__c AND o.round_application__c = a.id
      WHERE s.best_ever_cy_assignment_status__c = 'Accepted' AND s.archived__c = FALSE),
o AS (SELECT (SELECT name FROM schools WHERE id = offers.account_school__c) AS school, a.grade,
             offers.id IN (SELECT offer FROM j) AS taken,
             a.student__c IN (SELECT student FROM j) AS claimed,
             a.student__c IN (SELECT student FROM j WHERE enrolled) AS enrolled
      FROM offers JOIN a ON a.id = offers.round_application__c)
SELECT school, grade, count(*) AS offers, count(*) FILTER (taken) AS accepted,
       count(*) FILTER (NOT taken AND claimed) AS elsewhere, count(*) FILTER (NOT taken AND NOT claimed) AS unclaimed,
       count(*) FILTER (taken AND enrolled) AS enrolled, count(*) FILTER (taken AND enrolled) / count(*) AS fill_rate
FROM o GROUP BY school, grade
