"""Winning back messages that were rejected only for an unusable national ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import union_all
from .feeds import CLEANSERS, FEED_CTES_SQL, FEED_KEYS_BY_NAME, RULES

# Per feed: the rule for the ID, and whose ID it is.
ID_RULES = {"police": ("victim_national_id_invalid", "victim"), "court": ("defendant_id_invalid", "defendant"),
            "corrections": ("defendant_id_invalid", "defendant")}


def _name(role: str):
    return F.lower(F.trim(f"{role}_full_name")).alias("name")


def identity_repair(spark: SparkSession, feeds: dict[str, DataFrame], crimes: DataFrame, cases: DataFrame, path: str) -> DataFrame:
    """Propose the national ID that a message lacked, from people already known.

    A victim is looked up among the victims of accepted crimes, a court's defendant among the
    defendants of accepted cases, both by full name and date of birth; a prisoner can only be the
    defendant of the linked case, and is compared by name.  IDs that another message of theirs
    has already brought in are left out.  Where exactly one person fits, the messages are written to
    ``path``/<feed> in the feed's layout with the ID filled in, ready for ingestion.

    Returns feed, business_id, candidates and proposed_id.
    """
    known = {
        "police": crimes.select(_name("victim"), F.col("victim_date_of_birth").alias("fits"), F.col("victim_national_id").alias("id")),
        "court": cases.select(_name("defendant"), F.col("defendant_date_of_birth").alias("fits"), F.col("defendant_national_id").alias("id")),
        "corrections": cases.select(_name("defendant"), F.col("case_id").alias("fits"), F.col("defendant_national_id").alias("id")),
    }
    fits = {"police": "victim_date_of_birth", "court": "defendant_date_of_birth", "corrections": "linked_case_id"}
    reports = []
    for feed, (rule, role) in ID_RULES.items():
        key = FEED_KEYS_BY_NAME[feed]
        judged = CLEANSERS[feed](feeds[feed].select("*", F.struct("*").alias("_message")), keep=["_message"])
        valid = judged.where("blocking_issue_count = 0").select(F.col(key).alias("business_id"))
        lacking = judged.where((F.col("blocking_issue_count") == 1) & (F.col(rule) == 1) & F.col(key).isNotNull()).select(
            F.col(key).alias("business_id"), _name(role), F.col(fits[feed]).alias("fits"), "_message").join(valid, "business_id", "left_anti")
        people = known[feed].distinct()
        found = lacking.select("business_id", "name", "fits").distinct().join(people, ["name", "fits"], "left")
        proposals = found.groupBy("business_id").agg(F.count_distinct("id").alias("candidates"), F.min("id").alias("id")).select(
            F.lit(feed).alias("feed"), "business_id", "candidates", F.when(F.col("candidates") == 1, F.col("id")).alias("proposed_id"))
        proposals.write.parquet(f"{path}/_proposals/{feed}")
        proposals = spark.read.parquet(f"{path}/_proposals/{feed}")
        lacking.join(proposals.where("proposed_id is not null"), "business_id").select(
            F.col("_message").withField(f"{role}.national_id", F.col("proposed_id")).alias("_message")
        ).select("_message.*").write.parquet(f"{path}/{feed}")
        reports.append(proposals)
    return union_all(reports)


def _repair_sql(feed: str) -> str:
    rule, role = ID_RULES[feed]
    key = FEED_KEYS_BY_NAME[feed]
    parent = "accepted_crimes" if feed == "police" else "accepted_cases"
    fits = "p.case_id = m.linked_case_id" if feed == "corrections" else f"p.{role}_date_of_birth = m.{role}_date_of_birth"
    return f"""SELECT '{feed}' AS feed, m.{key} AS business_id, count(DISTINCT p.{role}_national_id) AS candidates,
  CASE WHEN count(DISTINCT p.{role}_national_id) = 1 THEN min(p.{role}_national_id) END AS proposed_id
FROM {feed}_rejected m LEFT JOIN {parent} p ON lower(trim(p.{role}_full_name)) = lower(trim(m.{role}_full_name)) AND {fits}
WHERE m.{key} IS NOT NULL AND m.broken = '{rule}' AND m.{key} NOT IN (SELECT {key} FROM {feed}_valid) GROUP BY m.{key}"""


def _rejected_sql(feed: str) -> str:
    broken = ", ".join(f"CASE WHEN {r} = 1 THEN '{r}' END" for r in RULES[feed])
    return f"{feed}_rejected AS (SELECT *, concat_ws(',', {broken}) AS broken FROM {feed}_flagged)"


IDENTITY_REPAIR_SQL = f"WITH {FEED_CTES_SQL}, {', '.join(map(_rejected_sql, ID_RULES))}\n" + "\nUNION ALL\n".join(map(_repair_sql, ID_RULES))
