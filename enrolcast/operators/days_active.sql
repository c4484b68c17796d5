-- Counting attendance rows per scholar since the start of the school year.
SELECT sa_scholar_id, count(*) AS days_active
FROM attendance
WHERE date_key >= DATE '2023-08-14' AND in_session = TRUE AND (attendance_status IN ('T', 'P') OR excused = TRUE)
GROUP BY sa_scholar_id
