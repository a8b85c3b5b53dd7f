"""Allowing or blocking URLs by rules for hosts and path prefixes.

A rule names a host and a path prefix and holds for the host, all its
subdomains and every path that starts with the prefix.  In the order of
(host with its labels reversed, path), the URLs of one host level under a
prefix form an interval, and intervals of one host are nested or apart.  A
URL is therefore looked up once for each of its host levels that has rules:
URLs and rules are sorted together, and a sweep carries the stack of rules
that are open at the last rule passed.  The longest of them that the path
starts with is the URL's rule at that level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULE_SCHEMA = "host string, path string, verdict string"
#: Tasks that the URLs of one host level are spread over when they are joined with the levels that have rules.
SPREAD = 32

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_levels(host: Column) -> Column:
    """The host and each of its parent domains, labels reversed: com, com.example, com.example.www."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, F.lit(1), n), "."))


def _nested(rules: DataFrame) -> DataFrame:
    """Each rule with the stack of rules open at its key: those whose path its own path starts with, shortest first."""
    own = rules.select(
        F.array_join(F.reverse(F.split("host", r"\.")), ".").alias("level"),
        "path", F.concat("host", "path").alias("rule"), "verdict",
    )
    starts = own.select(
        "level", F.col("path").alias("at"),
        F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))).alias("path"),
    )
    opened = F.struct(F.length("path").alias("length"), "path", "rule", "verdict")
    return starts.join(own, ["level", "path"]).groupBy("level", F.col("at").alias("path")).agg(
        F.sort_array(F.collect_list(opened)).alias("stack")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url", rows_per_sweep: int = 10_000) -> DataFrame:
    """``pages`` with host, path, rule and verdict of each URL; columns of these names are replaced.

    The longest fitting rule (host and path together, then the longer host)
    decides; without one, rule is null and the verdict is ``default``.  A null
    URL has an empty host and path, and is judged like any other.  Of two rules
    with the same host and path, block wins over allow.  Equal URLs are judged once, and a host
    level with more than ``rows_per_sweep`` URLs is swept in several parts,
    each with all rules of that level; there are never more copies of rules than URLs.
    """
    pages = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))}).drop("rule", "verdict")
    order = F.when(F.col("verdict") == "block", 0).otherwise(1)
    rules = rules.where("host is not null and path is not null and verdict is not null")
    rules = rules.groupBy(F.translate("host", _UPPER, _LOWER).alias("host"), "path").agg(F.min_by("verdict", order).alias("verdict"))
    stacks = _nested(rules)

    urls = pages.select("host", "path").distinct()
    looked_up = urls.select("host", "path", F.explode(_reversed_levels(F.col("host"))).alias("level"))
    parts = (
        looked_up.groupBy("level").agg(F.count(F.lit(1)).alias("n"))
        .join(stacks.groupBy("level").agg(F.count(F.lit(1)).alias("rules")), "level")
        .select("level", F.ceil(F.col("n") / F.greatest(F.lit(rows_per_sweep), "rules")).cast("int").alias("parts"))
    )
    spread = parts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    salted = looked_up.withColumn("salt", F.pmod(F.xxhash64("path", "host"), F.lit(SPREAD)).cast("int"))
    events = salted.join(spread, ["level", "salt"]).select(
        "level", F.pmod(F.xxhash64("host", "path"), F.col("parts")).cast("int").alias("part"), "path", "host",
        F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"),
    ).unionByName(
        stacks.join(parts, "level").select(
            "level", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "path",
            F.lit(None).cast("string").alias("host"), "stack",
        )
    )
    # Otherwise the joins' partitioning by level would be kept, with all parts of a level in one task.
    events = events.repartition("level", "part")
    # At equal keys a rule opens before the URLs, whose host is not null.
    sweep = Window.partitionBy("level", "part").orderBy("path", F.col("host").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("host is not null")
    best = (
        swept.withColumn("hit", F.try_element_at(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(-1)))
        .where("hit is not null")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("hit.rule").alias("length"), F.length("level").alias("host_length"), "hit.rule", "hit.verdict")).alias("hit"))
        .select("host", "path", "hit.rule", "hit.verdict")
    )
    return pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
