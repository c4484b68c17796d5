-- Cohort rows with a doubtful label; the first doubt that holds counts.
WITH l AS (SELECT *, trim(esd_id, ' ') AS x FROM (__COHORT_YIELD_LABEL__)),
d AS (SELECT *, CASE
        WHEN x IS NULL OR x = '' THEN 'no id'
        WHEN (SELECT count(DISTINCT student__c) FROM contacts WHERE trim(org_specific_id__c, ' ') = l.x) > 1 THEN 'shared id'
        WHEN yield = 0 AND x IN (SELECT sa_scholar_id FROM (__RETENTION_LABEL__)) THEN 'written differently'
        WHEN yield = 1 AND (SELECT count(DISTINCT date_key) FROM attendance WHERE sa_scholar_id = l.esd_id
             AND date_key >= DATE '2023-08-14' AND in_session AND (attendance_status IN ('T', 'P') OR excused)) < 5 THEN 'repeated days'
        WHEN yield = 1 AND (SELECT count(*) FROM enrolment WHERE sa_scholar_id = l.esd_id
             AND (ispreregistered IS DISTINCT FROM 'No' OR exit_reason_id IS NOT DISTINCT FROM 78)) > 0 THEN 'conflicting enrolment'
      END AS doubt FROM l)
SELECT student_id, esd_id, application_id, yield, doubt,
       CASE doubt WHEN 'written differently' THEN 1 WHEN 'repeated days' THEN 0 END AS suggested_yield
FROM d WHERE doubt IS NOT NULL
