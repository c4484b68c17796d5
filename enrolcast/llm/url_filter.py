"""URL verdicts: hand-written rules first, association rules mined from their decisions for the rest."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolcast.llm.texts import lower_ascii, pinned

#: (verdict, host, path): fits the host and its subdomains when the path starts so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Least share of labelled URLs that hold a token combination, and of those the share with the verdict.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.7


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for NULL or without ``://``."""
    parts = "://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def ruled(urls: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Adds the longest rule that fits (columns ``host`` and ``path``) and its verdict, else NULL."""
    rule = verdict = F.lit(None).cast("string")
    for decision, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return urls.withColumn("rule", rule).withColumn("verdict", verdict)


def url_tokens(host: Column, path: Column) -> Column:
    """Sorted distinct tokens: host labels, and path parts with numbers cut to their first digit."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(path, r"[/._-]+"), lambda x: F.when(x != "", F.concat(F.lit("path:"), F.regexp_replace(x, r"^(\d)\d+$", "$1*"))))
    return F.array_sort(F.array_distinct(F.array_compact(F.concat(labels, parts))))


def mined_rules(labelled: DataFrame) -> DataFrame:
    """Token combinations that foretell a verdict (columns ``tokens`` and ``verdict``).

    Returns antecedent, verdict, confidence and support, at most a few for
    each percent of support.  Labels of one kind only, or none, give few or no rules.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(items)
    found = model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
    return found.select("antecedent", F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "support")


def _matched(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict of the surest rule for each distinct token set, by an index from token to rules.

    A rule is listed under its rarest token only and is then checked whole.
    """
    token = rules.select(F.explode("antecedent").alias("token"), "antecedent", "verdict", "confidence", "support")
    rarity = token.groupBy("token").agg(F.max("support").alias("common"))
    index = pinned(
        token.join(rarity, "token")
        .groupBy("antecedent", "verdict", "confidence", "support")
        .agg(F.min(F.struct("common", "token"))["token"].alias("token"))
    )
    met = token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    fits = F.size(F.array_except("antecedent", "tokens")) == 0
    order = F.struct("confidence", "support", -F.size("antecedent"), "verdict")
    return met.where(fits).groupBy("tokens").agg(F.max(order)["verdict"].alias("mined"))


def judged_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Host, path, rule and verdict of each page (columns ``page_id`` and ``url``).

    URLs without a hand-written rule get the verdict of the surest mined rule
    that fits, and are allowed when none does; so are NULL and malformed URLs.
    Repeated rows are judged alike, each on its own.
    """
    host, path = host_and_path(F.col("url"))
    urls = ruled(pages.select("page_id", host.alias("host"), path.alias("path")), rules)
    urls = pinned(urls.withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    mined = mined_rules(urls.where("verdict is not null").select("tokens", "verdict"))
    verdicts = _matched(urls.where("verdict is null").select("tokens").distinct(), mined)
    return urls.join(verdicts, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit("allow")).alias("verdict")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    return judged_urls(spark.read.parquet(f"{folder}/pages.parquet"))
