-- Orientation check-in forced to 1 for listed parents that are contacts; RSVP total from before the override.
WITH s AS (SELECT id, best_ever_cy_assignment__c AS offer_ref FROM students
           WHERE best_ever_cy_assignment_status__c = 'Accepted' AND archived__c = FALSE),
sc AS (SELECT DISTINCT org_specific_id__c AS esd_id, student__c AS student FROM contacts),
a AS (SELECT id, name, student__c, parent_contact__c FROM applications
      WHERE status__c = 'Submitted' AND archived__c = FALSE AND recordtypeid <> '0127Q00000HbLx2QAF'
        AND (ineligibility_reason__c IS NULL OR ineligibility_reason__c NOT IN
             ('Age - Too Old', 'Test Application', 'Ineligible', 'Duplicate', 'Age - Too Young', 'No Proof'))),
r AS (__ENGAGEMENT_ROLLUP__),
chk AS (SELECT ref_id FROM manual_lists
        WHERE list_name = 'unmatched_parent_checkins' AND ref_id IN (SELECT id FROM contacts)),
rows AS (
    SELECT s.id AS student_id, sc.esd_id, a.id AS application_id, a.parent_contact__c AS parent_id,
           coalesce(r.orientation_rsvp, 0) AS orv, coalesce(r.orientation_checkin, 0) AS oc
    FROM s JOIN sc ON s.id = sc.student JOIN a ON s.id = a.student__c
    JOIN offers o ON o.id = s.offer_ref AND o.round_application__c = a.id
    LEFT JOIN r ON r.application_name = a.name)
SELECT student_id, esd_id, application_id, orv AS orientation_rsvp,
       CASE WHEN chk.ref_id IS NOT NULL THEN 1 ELSE oc END AS orientation_checkin,
       CASE WHEN orv = 1 OR oc = 1 THEN 1 ELSE 0 END AS total_orientation_rsvps
FROM rows LEFT JOIN chk ON chk.ref_id = rows.parent_id
