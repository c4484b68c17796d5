-- Six engagement flags per (parent key, event bucket).
WITH ev AS (
    SELECT substr(salesforce_id, strpos(salesforce_id, ':') + 1, 50) AS parent_key,
           CASE WHEN contains(lower(event_name), 'uniform') THEN 'Uniform Fitting'
                WHEN contains(lower(event_name), 'orientation') THEN 'Orientation'
                WHEN ends_with(lower(event_type), 'webinars') THEN 'Virtual Event'
                WHEN lower(event_name) = 'welcome to harbor academy family night' THEN 'Virtual Event'
                WHEN lower(event_name) = 'summer intensive' THEN 'Summer Intensive'
                ELSE 'In-Person Event' END AS event_type_bucket,
           status, event_name,
           coalesce(event_name = 'Harbor Academy Orientation' AND event_type = 'Prospective Family In-Person Events', FALSE) AS o
    FROM registrations)
SELECT parent_key, event_type_bucket,
       max(CASE WHEN status IN ('rsvp_yes', 'checkin_yes', 'checkin_no') THEN 1 ELSE 0 END) AS rsvp,
       max(CASE WHEN status = 'checkin_yes' AND o THEN 1 ELSE 0 END) AS orientation_checkin,
       max(CASE WHEN status = 'rsvp_yes' AND o THEN 1 ELSE 0 END) AS orientation_rsvp,
       max(CASE WHEN status = 'checkin_yes' AND starts_with(event_name, 'Community Support Day') THEN 1 ELSE 0 END) AS community_support_day,
       max(CASE WHEN status = 'checkin_yes' AND NOT contains(event_name, 'Orientation')
                 AND (contains(event_name, 'New Family') OR starts_with(event_name, 'Harbor Academy')) THEN 1 ELSE 0 END) AS new_family_day,
       max(CASE WHEN status IN ('checkin_yes', 'checkin_no') THEN 1 ELSE 0 END) AS attended
FROM ev GROUP BY parent_key, event_type_bucket
