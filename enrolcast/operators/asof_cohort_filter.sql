-- Cohort rows whose first offer was made by 2023-04-11, without the quick-app channel.
SELECT student_id, esd_id, application_id, first_offer_date, utm_source_bucketing FROM (__CHANNEL_ROWS__)
WHERE utm_source_bucketing <> 'Field Team Quick App' AND first_offer_date <= DATE '2023-04-11'
