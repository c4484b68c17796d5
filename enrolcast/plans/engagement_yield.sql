-- Enrolment rate by engagement flag value; reads the training cohort defined in training_basetable.sql.
WITH cohort AS (__TRAINING_BASETABLE__),
stacked AS (
    SELECT f.flag, f.value, c.yield
    FROM cohort c,
         LATERAL (VALUES ('uniform_ordered', c.uniform_ordered), ('accepted_first_rank', c.accepted_first_rank),
                         ('had_enrolled_sib', c.had_enrolled_sib), ('orientation_rsvp', c.orientation_rsvp),
                         ('total_orientation_rsvps', c.total_orientation_rsvps), ('orientation_checkin', c.orientation_checkin),
                         ('virtual_event_attended', c.virtual_event_attended),
                         ('in_person_event_attended', c.in_person_event_attended), ('new_family_day', c.new_family_day),
                         ('community_support_day', c.community_support_day)) AS f(flag, value))
SELECT flag, value, count(*) AS offers, CAST(sum(yield) AS BIGINT) AS enrolments, sum(yield) / count(*) AS rate
FROM stacked GROUP BY flag, value
