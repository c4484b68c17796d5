"""Business constants of the admissions network, kept in one place.

Every operator takes these as keyword defaults so that another network (or
another school year) can pass its own values without code changes.
"""

from __future__ import annotations

import datetime as dt

# Default home point (a central Manhattan location) used when a coordinate is missing.
DEFAULT_LATITUDE = 40.776676
DEFAULT_LONGITUDE = -73.971321

# First instructional day of the school year; attendance before it is summer programme.
SCHOOL_YEAR_START = dt.date(2023, 8, 14)
# Attendance statuses that count as present (tardy, present).
PRESENT_STATUSES = ("T", "P")
# Present days needed for an offer to count as an enrolment.
MIN_PRESENT_DAYS = 5
# Pre-registration value of scholars that count, and the no-show exit reason.
NOT_PREREGISTERED = "No"
NO_SHOW_EXIT_REASON = 78

# Application record type that is not counted, and reasons that make an application ineligible.
EXCLUDED_RECORD_TYPE = "0127Q00000HbLx2QAF"
INELIGIBLE_REASONS = (
    "Age - Too Old",
    "Test Application",
    "Ineligible",
    "Duplicate",
    "Age - Too Young",
    "No Proof",
)
SUBMITTED_STATUS = "Submitted"
ACCEPTED_STATUS = "Accepted"

# Priority groups that mean a sibling attends, or a parent works at the network.
SIBLING_PRIORITY_GROUPS = (
    "Sibling Attending Same School",
    "Sibling Attending Co-Located School",
    "Child of Staff",
)

# Organisation name, its school-name prefix, and the events the engagement flags look for.
ORGANISATION = "Harbor Academy"
SCHOOL_PREFIX = "HA "
ORIENTATION_EVENT_NAME = "Harbor Academy Orientation"
ORIENTATION_EVENT_TYPE = "Prospective Family In-Person Events"
WELCOME_EVENT_NAME = "welcome to harbor academy family night"
SUMMER_EVENT_NAME = "summer intensive"
COMMUNITY_DAY_PREFIX = "Community Support Day"
NEW_FAMILY_MARKER = "New Family"

# Field recruiters whose applications count as full field-team applications.
RECRUITER_ROSTER = (
    "Mara Velden",
    "Tobin Achterberg",
    "Ines Carvalho",
    "Priya Natarajan",
    "Osei Boateng",
    "Lena Vukovic",
)
QUICK_APP_CHANNEL = "Field Team Quick App"

# Schools whose offers before the cutoff belong to a separate spring round.
SEGMENT_CUTOFF = dt.date(2023, 5, 1)
SEGMENT_SCHOOLS = ("HA Linden Cove", "HA Heron Bay", "HA Pike Crossing")

# Grades eligible for the summer intensive: training year, and scoring year.
TRAIN_SUMMER_GRADES = ("5", "6")
SCORE_SUMMER_GRADES = ("4", "5", "6")
# Offer date assumed for every open offer of the scoring year.
SCORING_OFFER_DATE = dt.date(2024, 4, 4)
# Probability adjustment for a segment: grade four is halved.
ADJUST_GRADES = ("4",)
ADJUST_FACTOR = 0.5

# Middle-school names merge into one category level.
MIDDLE_SCHOOL_SUFFIX = " Middle School"
EXTRA_MIDDLE_SCHOOLS = ("HA Mossy Ford MS",)
MIDDLE_SCHOOL_GROUP = "Non-Ozone MS"

# Commute times above this many minutes are implausible and are replaced, as are gaps.
COMMUTE_MAX_MINUTES = 120.0
COMMUTE_FILL_MINUTES = 30.0

# Training looks back this many days from the run date.
LOOKBACK_DAYS = 365
# Run date of the 2023-24 season extract that the bundled jobs score by default.
DEFAULT_RUN_DATE = dt.date(2024, 4, 10)
DEFAULT_AS_OF = DEFAULT_RUN_DATE - dt.timedelta(days=LOOKBACK_DAYS)

# Production predictors, in attribution tie order, and the categorical ones among them.
PREDICTORS = (
    "scholar_grade",
    "school",
    "days_since_offer",
    "accepted_first_rank",
    "had_enrolled_sib",
    "commute_time",
    "summer_intensive",
)
CATEGORICAL_PREDICTORS = ("scholar_grade", "school")
TARGET = "yield"

# The six behaviour flags of the alternative models.
BEHAVIOUR_FLAGS = (
    "uniform_ordered",
    "accepted_first_rank",
    "had_enrolled_sib",
    "orientation_rsvp",
    "virtual_event_attended",
    "in_person_event_attended",
)

# Production boosting parameters.
BOOSTING_PARAMS = {
    "num_rounds": 100,
    "learning_rate": 0.1,
    "num_leaves": 2,
    "min_data_in_leaf": 100,
    "lambda_l1": 4.1741221405371745,
    "lambda_l2": 5.786942563087464,
    "feature_fraction": 0.4,
    "bagging_fraction": 0.9907131764658781,
    "bagging_freq": 3,
    "seed": 0,
}

# Second boosting set: eight leaves, with the engagement and channel predictors.
LEAFWISE_PARAMS = {
    "num_rounds": 100,
    "learning_rate": 0.1,
    "num_leaves": 8,
    "min_data_in_leaf": 25,
    "lambda_l1": 9.750895762102681,
    "lambda_l2": 8.658575746243313,
    "feature_fraction": 0.8999999999999999,
    "bagging_fraction": 0.9325400996589253,
    "bagging_freq": 1,
    "seed": 0,
}
LEAFWISE_PREDICTORS = (
    *PREDICTORS,
    "uniform_ordered",
    "orientation_rsvp",
    "virtual_event_attended",
    "in_person_event_attended",
    "utm_source_bucketing",
)

LEAFWISE_CATEGORICAL = (*CATEGORICAL_PREDICTORS, "utm_source_bucketing")

# Probability bands, upper-exclusive thresholds from the top (right-closed bands).
PROBABILITY_BANDS = (
    (0.8, ">80%"),
    (0.6, "60-80%"),
    (0.4, "40-60%"),
    (0.2, "20-40%"),
    (0.1, "10-20%"),
)
LOWEST_BAND = "0-10%"
