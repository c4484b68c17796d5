-- Cohort-join rows labelled by membership of their scholar id in the retained set.
WITH s AS (SELECT id, best_ever_cy_assignment__c AS offer_ref FROM students
           WHERE best_ever_cy_assignment_status__c = 'Accepted' AND archived__c = FALSE),
sc AS (SELECT DISTINCT org_specific_id__c AS esd_id, student__c AS student FROM contacts),
a AS (SELECT id, student__c FROM applications
      WHERE status__c = 'Submitted' AND archived__c = FALSE AND recordtypeid <> '0127Q00000HbLx2QAF'
        AND (ineligibility_reason__c IS NULL OR ineligibility_reason__c NOT IN
             ('Age - Too Old', 'Test Application', 'Ineligible', 'Duplicate', 'Age - Too Young', 'No Proof'))),
d AS (SELECT sa_scholar_id, count(*) AS n FROM attendance
      WHERE date_key >= DATE '2023-08-14' AND in_session = TRUE AND (attendance_status IN ('T', 'P') OR excused = TRUE)
      GROUP BY sa_scholar_id),
r AS (SELECT sa_scholar_id FROM d WHERE n >= 5 AND sa_scholar_id IN (
          SELECT sa_scholar_id FROM enrolment WHERE ispreregistered = 'No' AND (exit_reason_id IS NULL OR exit_reason_id <> 78)))
SELECT s.id AS student_id, sc.esd_id, a.id AS application_id,
       CASE WHEN sc.esd_id IN (SELECT sa_scholar_id FROM r) THEN 1 ELSE 0 END AS yield
FROM s JOIN sc ON s.id = sc.student JOIN a ON s.id = a.student__c
JOIN offers o ON o.id = s.offer_ref AND o.round_application__c = a.id
