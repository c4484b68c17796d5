-- Earliest orientation check-in time and RSVP date text per (parent key, event bucket).
WITH ev AS (
    SELECT substr(salesforce_id, strpos(salesforce_id, ':') + 1, 50) AS parent_key,
           CASE WHEN contains(lower(event_name), 'uniform') THEN 'Uniform Fitting'
                WHEN contains(lower(event_name), 'orientation') THEN 'Orientation'
                WHEN ends_with(lower(event_type), 'webinars') THEN 'Virtual Event'
                WHEN lower(event_name) = 'welcome to harbor academy family night' THEN 'Virtual Event'
                WHEN lower(event_name) = 'summer intensive' THEN 'Summer Intensive'
                ELSE 'In-Person Event' END AS event_type_bucket,
           status, checked_in, date_rsvped,
           coalesce(event_name = 'Harbor Academy Orientation' AND event_type = 'Prospective Family In-Person Events', FALSE) AS o
    FROM registrations)
SELECT parent_key, event_type_bucket,
       min(CASE WHEN status = 'checkin_yes' AND o THEN checked_in END) AS orientation_check_in_time,
       min(CASE WHEN status = 'rsvp_yes' AND o THEN substr(date_rsvped, 1, 10) END) AS orientation_rsvp_date
FROM ev GROUP BY parent_key, event_type_bucket
