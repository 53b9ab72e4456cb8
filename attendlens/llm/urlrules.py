"""URL filter: listed rules first, then token combinations mined from labelled URLs.

A rule is a host and the start of a path, such as ``example.org/es/``.  It fits its host and all
subdomains; the longest fitting rule decides.  For other URLs, Spark's FP-growth finds sets of
URL tokens that occur almost only in unwanted URLs.  A set becomes a rule if at least
``min_urls`` labelled URLs hold it and at least ``min_confidence`` of these are unwanted.  Rules
are matched through an inverted index: each is filed under its rarest token, so a URL is only
compared with rules that share that token.

Defined results for odd rows: a null URL, or one without ``://``, has an empty host and path and
is allowed; repeated URLs get equal verdicts; without labels only the listed rules count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendlens.llm.frames import saved

ALLOW, BLOCK = "allow", "block"
_UNWANTED = "//unwanted"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Different runs of letters and digits of host, path and query that hold a letter."""
    parts = F.split(F.lower(F.regexp_extract(url, "://([^#]*)", 1)), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(F.coalesce(parts, F.array().cast("array<string>")), lambda token: token.rlike(r"\p{L}")))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule (rule, verdict) that fits, and its verdict; null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, decision in sorted(rules, key=lambda one: len(one[0])):
        own_host, slash, own_path = name.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def mine_rules(labelled: DataFrame, min_confidence: float = 0.9, min_urls: int = 20, min_support: float = 0.001) -> DataFrame:
    """Rules from ``labelled`` (url, unwanted): ``tokens``, ``confidence`` and ``anchor``, the
    token that fewest labelled URLs hold."""
    marked = F.when(F.col("unwanted"), F.array(F.lit(_UNWANTED))).otherwise(F.array().cast("array<string>"))
    items = saved(labelled.where("url is not null and unwanted is not null").select(F.concat(url_tokens(F.col("url")), marked).alias("items")))
    count = items.count()
    support = min(1.0, max(min_support, min_urls / max(1, count)))
    model = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(items)
    enough = F.col("support") * count >= min_urls - 0.5
    found = model.associationRules.where(F.array_contains("consequent", _UNWANTED) & enough)
    found = found.select(F.array_sort("antecedent").alias("tokens"), "confidence")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = found.select("tokens", "confidence", F.explode("tokens").alias("token")).join(single, "token")
    return rarest.groupBy("tokens", "confidence").agg(F.min_by("token", F.struct("freq", "token")).alias("anchor"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], mined: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the listed rule that fits, else null) and ``verdict`` to
    ``pages`` (url)."""
    added = ("host", "path", "rule", "verdict")
    urls = pages.drop(*added).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"rule": rule, "__listed": verdict})
    open_urls = urls.where("__listed is null and url is not null").select("url").distinct().withColumn("__tokens", url_tokens(F.col("url")))
    filed = open_urls.withColumn("anchor", F.explode("__tokens")).join(mined, "anchor")
    blocked = filed.where(F.size(F.array_except("tokens", "__tokens")) == 0).select(F.col("url").alias("__url")).distinct()
    joined = urls.join(blocked, F.col("url") == F.col("__url"), "left")
    own = F.when(F.col("__url").isNotNull() & F.col("__listed").isNull(), BLOCK).otherwise(ALLOW)
    return joined.withColumn("verdict", F.coalesce("__listed", own)).drop("__listed", "__url")
