-- Priority group at the accepted rank, with the sibling-or-staff flag.
WITH s AS (SELECT id, best_ever_cy_assignment__c AS offer_ref, best_ever_cy_assignment_rank__c AS rank_raw FROM students
           WHERE best_ever_cy_assignment_status__c = 'Accepted' AND archived__c = FALSE),
sc AS (SELECT DISTINCT org_specific_id__c AS esd_id, student__c AS student FROM contacts),
a AS (SELECT id, student__c FROM applications
      WHERE status__c = 'Submitted' AND archived__c = FALSE AND recordtypeid <> '0127Q00000HbLx2QAF'
        AND (ineligibility_reason__c IS NULL OR ineligibility_reason__c NOT IN
             ('Age - Too Old', 'Test Application', 'Ineligible', 'Duplicate', 'Age - Too Young', 'No Proof'))),
pr AS (SELECT DISTINCT app_round_application__c AS papp, program_rank__c AS prank, priority_group_verbiage__c AS pgroup
       FROM priorities)
SELECT s.id AS student_id, sc.esd_id, a.id AS application_id, pr.pgroup AS priority_group,
       CASE WHEN pr.pgroup IN ('Sibling Attending Same School', 'Sibling Attending Co-Located School', 'Child of Staff')
            THEN 1 ELSE 0 END AS had_enrolled_sib
FROM s JOIN sc ON s.id = sc.student JOIN a ON s.id = a.student__c
JOIN offers o ON o.id = s.offer_ref AND o.round_application__c = a.id
LEFT JOIN pr ON pr.papp = a.id AND pr.prank = s.rank_raw
