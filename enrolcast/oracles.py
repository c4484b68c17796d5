"""Reference SQL (DuckDB dialect) stating the results of the rule-based queries.

Each query's SQL lives beside its code as ``<query>.sql``; this module only
collects them by name, expanding ``__NAME__`` markers into the named SQL, so
tests can compare Spark results with them.  Some state one step only and read
the result of the step before it, as a view.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("enrolcast.plans", "enrolcast.operators")

# Placeholders a query's SQL uses to read another query's SQL as a subquery.
INCLUDES = {
    "__SCORING_BASETABLE__": "scoring_basetable",
    "__ENRICH_TRAINING_COHORT__": "enrich_training_cohort",
    "__COMMUTE_LOOKUP__": "commute_lookup",
    "__ENGAGEMENT_ROLLUP__": "engagement_rollup",
    "__DAYS_ACTIVE__": "days_active",
    "__RETENTION_LABEL__": "retention_label",
    "__COHORT_YIELD_LABEL__": "cohort_yield_label",
    "__EVENT_FLAGS__": "event_flags",
}

# Results that a single step's SQL reads as views.
STEPS = {"__TRAINING_BASETABLE__": "training_basetable", "__CHANNEL_ROWS__": "channel_rows"}


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _expanded() -> dict[str, str]:
    sources = {
        entry.name[: -len(".sql")]: entry.read_text()
        for package in PACKAGES
        for entry in resources.files(package).iterdir()
        if entry.name.endswith(".sql")
    }

    def expand(sql: str) -> str:
        for marker, name in INCLUDES.items():
            if marker in sql:
                sql = sql.replace(marker, expand(_strip_comments(sources[name])))
        return sql

    return {name: expand(sql) for name, sql in sorted(sources.items())}


def oracle_queries() -> dict[str, str]:
    """SQL over the raw tables alone."""
    from enrolcast.sources.tables import RAW_LOAD_AUDIT_SQL

    whole = {name: sql for name, sql in _expanded().items() if not any(marker in sql for marker in STEPS)}
    return whole | {"raw_load_audit": RAW_LOAD_AUDIT_SQL}


def step_queries() -> dict[str, tuple[str, str]]:
    """SQL of single steps, each with the name of the view it reads besides the raw tables."""
    found = {}
    for name, sql in _expanded().items():
        for marker, view in STEPS.items():
            if marker in sql:
                found[name] = view, sql.replace(marker, f"SELECT * FROM {view}")
    return found
