-- One engagement row per (eligible application name, parent key).
WITH a AS (SELECT name, parent_contact__c FROM applications
           WHERE status__c = 'Submitted' AND archived__c = FALSE AND recordtypeid <> '0127Q00000HbLx2QAF'
             AND (ineligibility_reason__c IS NULL OR ineligibility_reason__c NOT IN
                  ('Age - Too Old', 'Test Application', 'Ineligible', 'Duplicate', 'Age - Too Young', 'No Proof'))),
ev AS (
    SELECT substr(salesforce_id, strpos(salesforce_id, ':') + 1, 50) AS pkey,
           CASE WHEN contains(lower(event_name), 'uniform') THEN 'Uniform Fitting'
                WHEN contains(lower(event_name), 'orientation') THEN 'Orientation'
                WHEN ends_with(lower(event_type), 'webinars') THEN 'Virtual Event'
                WHEN lower(event_name) = 'welcome to harbor academy family night' THEN 'Virtual Event'
                WHEN lower(event_name) = 'summer intensive' THEN 'Summer Intensive'
                ELSE 'In-Person Event' END AS bucket,
           status, event_name, checked_in, date_rsvped,
           coalesce(event_name = 'Harbor Academy Orientation' AND event_type = 'Prospective Family In-Person Events', FALSE) AS o
    FROM registrations),
f AS (
    SELECT pkey, bucket,
           max(CASE WHEN status IN ('rsvp_yes', 'checkin_yes', 'checkin_no') THEN 1 ELSE 0 END) AS rsvp,
           max(CASE WHEN status = 'checkin_yes' AND o THEN 1 ELSE 0 END) AS oc,
           max(CASE WHEN status = 'rsvp_yes' AND o THEN 1 ELSE 0 END) AS orv,
           max(CASE WHEN status = 'checkin_yes' AND starts_with(event_name, 'Community Support Day') THEN 1 ELSE 0 END) AS csd,
           max(CASE WHEN status = 'checkin_yes' AND NOT contains(event_name, 'Orientation')
                     AND (contains(event_name, 'New Family') OR starts_with(event_name, 'Harbor Academy')) THEN 1 ELSE 0 END) AS nfd,
           max(CASE WHEN status IN ('checkin_yes', 'checkin_no') THEN 1 ELSE 0 END) AS att,
           min(CASE WHEN status = 'checkin_yes' AND o THEN checked_in END) AS cit,
           min(CASE WHEN status = 'rsvp_yes' AND o THEN substr(date_rsvped, 1, 10) END) AS rd
    FROM ev GROUP BY pkey, bucket)
SELECT a.name AS application_name, f.pkey AS parent_key,
       max(coalesce(f.orv, 0)) AS orientation_rsvp, max(coalesce(f.oc, 0)) AS orientation_checkin,
       max(coalesce(f.csd, 0)) AS community_support_day, max(coalesce(f.nfd, 0)) AS new_family_day,
       max(coalesce(CASE WHEN f.bucket = 'Virtual Event' THEN f.att END, 0)) AS virtual_event_attended,
       max(coalesce(CASE WHEN f.bucket = 'In-Person Event' THEN f.rsvp END, 0)) AS in_person_event_rsvp,
       max(coalesce(CASE WHEN f.bucket = 'In-Person Event' THEN f.att END, 0)) AS in_person_event_attended,
       min(f.rd) AS orientation_rsvp_date, min(f.cit) AS orientation_check_in_time
FROM a LEFT JOIN f ON a.parent_contact__c = f.pkey
GROUP BY a.name, f.pkey
