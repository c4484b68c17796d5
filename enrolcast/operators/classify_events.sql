-- Event bucket per registration, first match winning.
SELECT salesforce_id, event_name, event_type,
       CASE WHEN contains(lower(event_name), 'uniform') THEN 'Uniform Fitting'
            WHEN contains(lower(event_name), 'orientation') THEN 'Orientation'
            WHEN ends_with(lower(event_type), 'webinars') THEN 'Virtual Event'
            WHEN lower(event_name) = 'welcome to harbor academy family night' THEN 'Virtual Event'
            WHEN lower(event_name) = 'summer intensive' THEN 'Summer Intensive'
            ELSE 'In-Person Event' END AS event_type_bucket
FROM registrations
