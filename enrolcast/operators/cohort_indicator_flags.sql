-- Rule features of each rank-matched cohort row at the as-of date 2023-04-11.
WITH s AS (SELECT id, best_ever_cy_assignment__c AS offer_ref, best_ever_cy_assignment_rank__c AS rank_raw,
                  free_uniform_order_date__c AS uod, is_english_language_learner__c AS ell, is_homeless__c AS homeless,
                  survey_representative_first_name__c AS f, survey_representative_last_name__c AS l
           FROM students WHERE best_ever_cy_assignment_status__c = 'Accepted' AND archived__c = FALSE),
sc AS (SELECT DISTINCT org_specific_id__c AS esd_id, student__c AS student FROM contacts),
a AS (SELECT id, student__c, current_grade__c AS grade FROM applications
      WHERE status__c = 'Submitted' AND archived__c = FALSE AND recordtypeid <> '0127Q00000HbLx2QAF'
        AND (ineligibility_reason__c IS NULL OR ineligibility_reason__c NOT IN
             ('Age - Too Old', 'Test Application', 'Ineligible', 'Duplicate', 'Age - Too Young', 'No Proof'))),
o AS (SELECT id, round_application__c, min(offer_date__c) OVER (PARTITION BY round_application__c) AS fod FROM offers),
pr AS (SELECT DISTINCT app_round_application__c AS papp, program_rank__c AS prank, priority_group_verbiage__c AS pgroup
       FROM priorities)
SELECT s.id AS student_id, sc.esd_id, a.id AS application_id,
       CASE WHEN a.grade IN ('5', '6') THEN 1 ELSE 0 END AS summer_intensive,
       CAST(date_diff('day', o.fod, DATE '2023-04-11') AS INTEGER) AS days_since_offer,
       CASE WHEN s.uod <= DATE '2023-04-11' THEN 1 ELSE 0 END AS uniform_ordered,
       CASE WHEN s.rank_raw = 1 THEN 1 ELSE 0 END AS accepted_first_rank,
       CASE WHEN pr.pgroup IN ('Sibling Attending Same School', 'Sibling Attending Co-Located School', 'Child of Staff')
            THEN 1 ELSE 0 END AS had_enrolled_sib,
       CASE WHEN s.ell = 'Yes' THEN 1 ELSE 0 END AS ell_status,
       CASE WHEN s.homeless IS TRUE THEN 1 ELSE 0 END AS homeless_status,
       s.f || ' ' || s.l AS recruiter_full_name
FROM s JOIN sc ON s.id = sc.student JOIN a ON s.id = a.student__c
JOIN o ON o.id = s.offer_ref AND o.round_application__c = a.id
LEFT JOIN pr ON pr.papp = a.id AND pr.prank = s.rank_raw
