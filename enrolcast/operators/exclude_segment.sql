-- As-of rows without the early offers of the three spring-round schools (unknown counts as excluded).
SELECT student_id, esd_id, application_id, first_offer_date, accepted_school FROM (__CHANNEL_ROWS__)
WHERE utm_source_bucketing <> 'Field Team Quick App' AND first_offer_date <= DATE '2023-04-11'
  AND coalesce(NOT (first_offer_date < DATE '2023-05-01'
                    AND accepted_school IN ('HA Linden Cove', 'HA Heron Bay', 'HA Pike Crossing')), FALSE)
