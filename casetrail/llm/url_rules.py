"""Allowing and blocking pages by rules on host and path.

A rule names a host and a path: it fits that host and all its subdomains when the
URL's path starts with the rule's path.  Of all rules that fit, the longest wins.

Rule sets can hold millions of entries, so no URL is compared with all of them.  Each
URL is expanded into the few (host suffix, path prefix) expressions that a rule could
have, these are joined with the rules on the first four bytes of their SHA-256
digests, and a hit counts only when the whole digests agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table

RULES_SCHEMA = "action string, host string, path string"

# Rule sets counted to be at most this large (some 100 MB) are sent to every task;
# larger ones are joined by a shuffle.
BROADCAST_RULES = 500_000

# The rules of the page crawl: action, host, path.
CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """The host (with any port) after the first ``://``, A-Z in lower case; '' if none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(_lower(host), F.lit(""))


def url_path(url: Column) -> Column:
    """The path that follows the host, without query and fragment; '' if none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    """SHA-256 of one expression; the space cannot occur between the two by accident
    because the host's length is part of it."""
    return F.sha2(F.concat_ws(" ", F.length(host).cast("string"), host, path), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the rows of ``pages``.

    ``rules`` has the columns action, host and path.  The longest fitting rule wins;
    between equally long ones the longer host, then ``block`` over ``allow``.  A URL
    that no rule fits has a NULL rule and the ``default`` verdict.  A NULL URL or one
    without ``://`` has an empty host and path, which only a rule with an empty host
    and path would fit.  Repeated rows stay repeated.  ``pages`` should hold only the
    columns to be returned; any that are named like the four new ones are replaced.

    Only the rules' own numbers of host labels and path lengths are expanded (two
    short lists, bounded by the length of a URL).
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    keep = pages.columns
    rules = rules.select(
        F.col("action"), F.coalesce(_lower(F.col("host")), F.lit("")).alias("h"), F.coalesce("path", F.lit("")).alias("p")
    ).where(F.col("action").isNotNull())
    shape = rules.agg(
        F.collect_set(F.size(F.split("h", r"\."))).alias("labels"), F.collect_set(F.length("p")).alias("lengths"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    best = F.max_by(
        F.struct(F.concat("h", "p").alias("rule"), F.col("action")),
        F.struct(F.length(F.concat("h", "p")), F.length("h"), F.col("action") == "block"),
    )
    hashed = rules.groupBy("h", "p").agg(F.max("action").alias("action"))  # block over allow
    hashed = hashed.select(
        "h", "p", "action", _digest(F.col("h"), F.col("p")).alias("rule_digest")
    ).withColumn("short", _short(F.col("rule_digest")))
    if shape["n"] <= BROADCAST_RULES:
        hashed = F.broadcast(hashed)

    # Equal rows are judged together and counted, so that none is lost or doubled.
    parts = pages.withColumns({"_host": url_host(F.col(url)), "_path": url_path(F.col(url))})
    labels = F.split("_host", r"\.")
    counts, lengths = sorted(shape["labels"]), sorted(shape["lengths"])
    expressions = [
        F.when(
            (F.size(labels) >= n) & (F.length("_path") >= k),
            F.struct(
                F.substring_index("_host", ".", -n).alias("host"), F.substring("_path", 1, k).alias("path")
            ),
        )
        for n in counts for k in lengths
    ]
    # The NULL entry keeps URLs that have no expression, and counts each row once.
    expanded = parts.withColumn(
        "_expression",
        F.explode(F.concat(F.array(F.lit(None).cast("struct<host:string,path:string>")), F.array_compact(F.array(*expressions))))
        if expressions else F.lit(None).cast("struct<host:string,path:string>"),
    )
    expanded = expanded.withColumn("_digest", _digest(F.col("_expression.host"), F.col("_expression.path")))
    # Rows without an expression get keys below zero, which no rule has, spread by row.
    apart = -1 - F.pmod(F.xxhash64(*keep), F.lit(1 << 31))
    expanded = expanded.withColumn("_short", F.when(F.col("_expression").isNotNull(), _short(F.col("_digest"))).otherwise(apart))
    hits = expanded.join(hashed, (F.col("_short") == F.col("short")) & (F.col("_digest") == F.col("rule_digest")), "left")
    judged = hits.groupBy(*keep, "_host", "_path").agg(
        best.alias("_best"), F.count_if(F.col("_expression").isNull()).alias("_rows")
    )
    return judged.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows")))).select(
        *keep, F.col("_host").alias("host"), F.col("_path").alias("path"),
        F.col("_best.rule").alias("rule"), F.coalesce("_best.action", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every crawled page by the crawl's rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, spark.createDataFrame(CRAWL_RULES, RULES_SCHEMA))
    return judged.select("page_id", "host", "path", "rule", "verdict")
