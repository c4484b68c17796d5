"""Row-level rules as Spark Column expressions.

Everything here builds a ``Column`` from built-in functions, so the rules stay
inside whole-stage code generation and push no Python into the hot path.
NULL handling follows SQL three-valued logic unless a rule says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrolcast import config as C


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """1 when the condition is true, 0 when it is false or unknown."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Ordered rule list: the label of the first true condition, else the default."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def missing_double(c: str | Column) -> Column:
    """True when a double is NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def fill_missing(c: str | Column, value: float) -> Column:
    """Replace NULL and NaN by a constant."""
    c = col(c)
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(value))


def impute_latitude(c: str | Column, default: float = C.DEFAULT_LATITUDE) -> Column:
    return fill_missing(c, default)


def impute_longitude(c: str | Column, default: float = C.DEFAULT_LONGITUDE) -> Column:
    return fill_missing(c, default)


def strip_id_prefix(c: str | Column, length: int = 50) -> Column:
    """Up to ``length`` characters after the first ':' (from the start if none)."""
    c = col(c)
    return c.substr(F.instr(c, ":") + F.lit(1), F.lit(length))


def exact_in(c: str | Column, values: Sequence[str]) -> Column:
    """Whole-string, case- and space-sensitive membership (NULL stays NULL)."""
    return col(c).isin(list(values))


def classify_event(
    name: str | Column,
    event_type: str | Column,
    welcome_name: str = C.WELCOME_EVENT_NAME,
    summer_name: str = C.SUMMER_EVENT_NAME,
) -> Column:
    """Event bucket, first match winning, case-insensitive."""
    n = F.lower(col(name))
    t = F.lower(col(event_type))
    return first_match(
        [
            (n.contains("uniform"), "Uniform Fitting"),
            (n.contains("orientation"), "Orientation"),
            (t.endswith("webinars"), "Virtual Event"),
            (n == F.lit(welcome_name), "Virtual Event"),
            (n == F.lit(summer_name), "Summer Intensive"),
        ],
        "In-Person Event",
    )


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def attribute_channel(
    verified_parent: str | Column,
    recruiter_first: str | Column,
    recruiter_full: str | Column,
    source: str | Column,
    medium: str | Column,
    campaign: str | Column,
    roster: Sequence[str] = C.RECRUITER_ROSTER,
) -> Column:
    """Marketing channel by ordered rules; only the quick-app test ignores case.

    Vertical bars in campaign tokens are literal characters; a NULL field
    fails every test that reads it.
    """
    s, m, c = col(source), col(medium), col(campaign)
    google_cpc = (s == "google") & (m == "cpc")
    rules = [
        (col(verified_parent) == "Verified", "Parent Referral"),
        (F.lower(col(recruiter_first)).contains("quick"), C.QUICK_APP_CHANNEL),
        (col(recruiter_full).isin(list(roster)), "Field Team Full App"),
        (m == "recruiter", "Field Team Full App"),
        (
            (s == "scholar_recruitment") & m.isin("print", "adpartnereblasts", "MommyPoppins"),
            "Field Team Full App",
        ),
        (
            (s == "scholar_recruitment")
            & m.isin("in_person_tours", "in_person_tour", "open_house", "virtual_info_sessions"),
            "Field Team Event Link",
        ),
        (s == "schoar_recruitment", "Field Team Event Link"),
        ((s == "scholar-recruitment") & (m == "eztext"), "Field Team Event Link"),
        ((s == "school_tours") & (m == "tour_brochure"), "Field Team Event Link"),
        (s.isin("braze", "emma") | (m == "email") | c.contains("sms") | (c == "email"), "Email/SMS"),
        ((s == "bing") & (m == "cpc"), "Bing Branded Search"),
        (s == "FM_FB_IG", "Paid Meta"),
        (s == "niche", "Niche"),
        (s == "GreatSchools", "Great Schools"),
        (s == "offline", "Offline"),
        (m.isin("social", "organic-social"), "Organic Social"),
        (s == "parent_referral_program", "Parent Referral"),
        ((s == "Bitly") & (m == "Referral"), "Parent Referral"),
        (s == "tatari_streaming", "Tatari"),
        (s == "thesis", "Thesis"),
        (s == "FM_TIKTOK", "TikTok"),
        (s.isin("faq-page", "app-dashboard"), "Website"),
        (google_cpc & ((c == "Brand") | c.contains("|Brand|")), "Google Branded Search"),
        (
            google_cpc & ((c == "Scholar") | c.contains("|NB|") | (c == "05052023")),
            "Google Non Brand Search",
        ),
        (google_cpc & c.contains("|PerformanceMax|"), "Google Performance Max"),
        (google_cpc & c.contains("|Discovery|"), "Google Discovery"),
        (google_cpc & c.contains("|Video|"), "Google Video - YouTube"),
        (google_cpc, "Google Non Brand Search"),
    ]
    return first_match(rules, "Organic / No Tracking")


_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def coerce_number(c: str | Column) -> Column:
    """Plain decimal text to double; anything else (``n/a``, ``41 min``, '') is NULL."""
    c = col(c)
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def replace_outliers(
    c: str | Column,
    upper: float = C.COMMUTE_MAX_MINUTES,
    fill: float = C.COMMUTE_FILL_MINUTES,
    fill_missing_values: bool = True,
) -> Column:
    """Values above ``upper`` become ``fill``; gaps become ``fill`` too when switched on."""
    c = col(c)
    out = F.when(c > F.lit(upper), F.lit(fill)).otherwise(c)
    if fill_missing_values:
        out = F.when(c.isNull() | F.isnan(c), F.lit(fill)).otherwise(out)
    return out


def collapse_school(
    c: str | Column,
    suffix: str = C.MIDDLE_SCHOOL_SUFFIX,
    extra: Sequence[str] = C.EXTRA_MIDDLE_SCHOOLS,
    group: str = C.MIDDLE_SCHOOL_GROUP,
) -> Column:
    """Middle-school names become one level; other values (NULL too) are unchanged."""
    c = col(c)
    return F.when(c.endswith(suffix) | c.isin(list(extra)), F.lit(group)).otherwise(c)


def grade_ordinal(c: str | Column) -> Column:
    """'K' is 0, integer text its value, anything else NULL."""
    c = col(c)
    return F.when(c == "K", F.lit(0)).when(c.rlike(r"^[0-9]{1,9}\z"), c.try_cast("int"))


def in_band(c: str | Column, low: int, high: int) -> Column:
    """1 when low <= value <= high, else 0 (NULL gives 0)."""
    return flag(col(c).between(low, high))


def probability_band(
    p: str | Column, bands=C.PROBABILITY_BANDS, lowest: str = C.LOWEST_BAND
) -> Column:
    """Right-closed reporting bands; NULL and NaN fall in the lowest band.

    NaN compares greater than every number in Spark, so it is tested first.
    """
    p = col(p)
    expr = F.when(p.isNull() | F.isnan(p), F.lit(lowest))
    for threshold, label in bands:
        expr = expr.when(p > F.lit(threshold), F.lit(label))
    return expr.otherwise(F.lit(lowest))


def threshold_class(p: str | Column, threshold: float = 0.5) -> Column:
    """1 only when p is strictly above the threshold."""
    return flag(col(p) > F.lit(threshold))


def segment_adjust(
    p: str | Column,
    segment: str | Column,
    values: Sequence[str] = C.ADJUST_GRADES,
    factor: float = C.ADJUST_FACTOR,
) -> Column:
    """Scale p by ``factor`` for rows whose segment value is listed."""
    p = col(p)
    return F.when(col(segment).isin(list(values)), p * F.lit(factor)).otherwise(p)


def safe_log(c: str | Column) -> Column:
    """Natural log of a positive value; NULL for NULL, zero or negative."""
    c = col(c)
    return F.when(c > 0, F.log(c))
