"""Every version of each crime, case and prison record, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.aggregates import union_all
from ..operators.joins import keep_with_parent
from .feeds import (
    CLEANSERS, COLUMNS, CORRECTIONS_PARENT, COURT_PARENT, FEED_CTES_SQL, FEED_KEYS_BY_NAME, locally_valid,
)


def versions(copies: DataFrame, key: str) -> DataFrame:
    """The different states of each ``key`` in order of ``ingested_at``, with version,
    valid_from, valid_to and changed_columns.

    Copies that arrived at one instant are one state, which takes the greatest value of each
    column; a missing instant comes before all others.  A state that repeats the one before it is no
    new version, so sending a message again changes nothing.  Copies are merged before they
    are put in order: what a window sorts is the instants of one key.
    """
    facts = sorted(c for c in copies.columns if c not in (key, "ingested_at"))
    states = copies.where(F.col(key).isNotNull()).groupBy(key, "ingested_at").agg(F.struct(*[F.max(c).alias(c) for c in facts]).alias("state"))
    order = Window.partitionBy(key).orderBy(F.col("ingested_at").asc_nulls_first())
    before = states.withColumns({"_before": F.lag("state").over(order), "_place": F.row_number().over(order)})
    changed = F.concat_ws(",", *[F.when(~F.col(f"state.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in facts])
    kept = before.withColumn("changed_columns", F.when(F.col("_place") > 1, changed)).where("_place = 1 or changed_columns <> ''")
    return kept.select(
        key, F.row_number().over(order).alias("version"), F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(order).alias("valid_to"), "changed_columns", "state.*")


def file_history(spark: SparkSession, feeds: dict[str, DataFrame], crimes: DataFrame, cases: DataFrame, path: str) -> DataFrame:
    """Write a history table per feed to ``path``/<feed>, from all copies whose parent is accepted,
    and return the versions of all feeds without the facts themselves."""
    parents = {"police": None, "court": (crimes, COURT_PARENT), "corrections": (cases, CORRECTIONS_PARENT)}
    reports = []
    for feed, parent in parents.items():
        copies = locally_valid(CLEANSERS[feed](feeds[feed]), feed)
        key = FEED_KEYS_BY_NAME[feed]
        versions(keep_with_parent(copies, *parent) if parent else copies, key).write.parquet(f"{path}/{feed}")
        reports.append(spark.read.parquet(f"{path}/{feed}").select(
            F.lit(feed).alias("feed"), F.col(key).alias("business_id"), "version", "valid_from", "valid_to", "changed_columns"))
    return union_all(reports)


def _history_sql(feed: str, accepted: str) -> str:
    key = FEED_KEYS_BY_NAME[feed]
    facts = sorted(c for c in COLUMNS[feed] if c not in (key, "ingested_at"))
    changed = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in facts)
    return f"""SELECT '{feed}' AS feed, business_id, (row_number() OVER v)::INT AS version, ingested_at AS valid_from,
  lead(ingested_at) OVER v AS valid_to, CASE WHEN place > 1 THEN changed END AS changed_columns
FROM (SELECT {key} AS business_id, ingested_at, row_number() OVER w AS place, concat_ws(',', {changed}) AS changed
  FROM (SELECT {key}, ingested_at, {', '.join(f'max({c}) AS {c}' for c in facts)} FROM {feed}_valid x {accepted} GROUP BY ALL)
  WINDOW w AS (PARTITION BY {key} ORDER BY ingested_at NULLS FIRST))
WHERE place = 1 OR changed <> '' WINDOW v AS (PARTITION BY business_id ORDER BY ingested_at NULLS FIRST)"""


FILE_HISTORY_SQL = f"WITH {FEED_CTES_SQL}\n" + "\nUNION ALL\n".join(_history_sql(*x) for x in {
    "police": "", "court": "WHERE linked_crime_id IN (SELECT crime_id FROM accepted_crimes)",
    "corrections": "WHERE (linked_case_id, defendant_national_id) IN (SELECT (case_id, defendant_national_id) FROM accepted_cases)",
}.items())
