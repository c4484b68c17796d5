-- School name, referral verification and parent campaign fields of each cohort row.
WITH s AS (SELECT id, best_ever_cy_assignment__c AS offer_ref FROM students
           WHERE best_ever_cy_assignment_status__c = 'Accepted' AND archived__c = FALSE),
sc AS (SELECT DISTINCT org_specific_id__c AS esd_id, student__c AS student FROM contacts),
a AS (SELECT id, name, student__c, parent_contact__c FROM applications
      WHERE status__c = 'Submitted' AND archived__c = FALSE AND recordtypeid <> '0127Q00000HbLx2QAF'
        AND (ineligibility_reason__c IS NULL OR ineligibility_reason__c NOT IN
             ('Age - Too Old', 'Test Application', 'Ineligible', 'Duplicate', 'Age - Too Young', 'No Proof'))),
pc AS (SELECT DISTINCT id AS pc_id, lastname, utm_source__c, utm_medium__c, utm_campaign__c, utm_content__c, uuid__c
       FROM contacts),
refs AS (SELECT ref_id, verified_parent FROM manual_lists WHERE list_name = 'parent_referrals')
SELECT s.id AS student_id, sc.esd_id, a.id AS application_id, sch.name AS accepted_school, refs.verified_parent,
       pc.utm_source__c AS utm_source, pc.utm_medium__c AS utm_medium, pc.utm_campaign__c AS utm_campaign,
       pc.utm_content__c AS utm_content, pc.uuid__c AS parent_uuid
FROM s JOIN sc ON s.id = sc.student JOIN a ON s.id = a.student__c
JOIN offers o ON o.id = s.offer_ref AND o.round_application__c = a.id
LEFT JOIN schools sch ON sch.id = o.account_school__c
LEFT JOIN refs ON refs.ref_id = a.name
LEFT JOIN pc ON pc.pc_id = a.parent_contact__c
