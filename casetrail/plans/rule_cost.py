"""What each blocking rule keeps out, children lost with their parents included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import union_all
from ..operators.joins import keep_with_parent
from ..operators.quality import latest_per_key
from .feeds import (
    CLEANSERS, COLUMNS, CORRECTIONS_PARENT, CORRECTIONS_RULES, COURT_COLUMNS, COURT_PARENT, COURT_RULES,
    FEED_CTES_SQL, POLICE_RULES, RULES, _latest_order,
)

RULE = ["feed", "rule"]


def _nearly_valid(messages: DataFrame, feed: str) -> DataFrame:
    """Messages that break at most one rule, with that rule's name."""
    broken = F.coalesce(*[F.when(F.col(r) == 1, F.lit(r)) for r in RULES[feed]])
    return CLEANSERS[feed](messages).where("blocking_issue_count <= 1").select(
        *COLUMNS[feed], F.when(broken.isNotNull(), F.lit(feed)).alias("feed"), broken.alias("rule"))


def _gained(rows: DataFrame, accepted: DataFrame, key: str) -> DataFrame:
    return rows.select(*RULE, key).where(F.col(key).isNotNull()).distinct().join(accepted.select(key), key, "left_anti")


def rule_cost(spark: SparkSession, feeds: dict[str, DataFrame], crimes: DataFrame, cases: DataFrame, records: DataFrame) -> DataFrame:
    """Per rule, how many more crimes, cases and records would be accepted if it alone were
    withdrawn.

    The feeds are not judged anew for each rule.  Only what a rule's withdrawal adds is followed:
    messages that break that rule alone, the children of crimes gained by it, and the cases whose
    surviving copy it changes, since records are checked against that copy.
    """
    police, court, corrections = (_nearly_valid(feeds[f], f) for f in RULES)
    won_crimes = _gained(police.where("rule is not null"), crimes, "crime_id")

    links = won_crimes.withColumnRenamed("crime_id", "linked_crime_id")
    more_copies = court.where("rule is null").drop(*RULE).join(links, "linked_crime_id").unionByName(
        keep_with_parent(court.where("rule is not null"), crimes, COURT_PARENT))
    won_cases = _gained(more_copies, cases, "case_id")
    touched = more_copies.select(*RULE, "case_id").distinct()
    survivors = latest_per_key(more_copies.unionByName(cases.join(touched, "case_id").select(*more_copies.columns)), "case_id", within=RULE)

    parents = survivors.select(*RULE, *[F.col(p).alias(c) for c, p in CORRECTIONS_PARENT.items()])
    more_records = corrections.where("rule is null").drop(*RULE).join(parents, list(CORRECTIONS_PARENT)).select(*RULE, "record_id")
    won_records = _gained(more_records.unionByName(
        keep_with_parent(corrections.where("rule is not null"), cases, CORRECTIONS_PARENT).select(*RULE, "record_id")), records, "record_id")

    won = {"crimes": won_crimes, "cases": won_cases, "records": won_records}
    counts = union_all([rows.groupBy(*RULE).agg(F.count(F.lit(1)).alias(name)) for name, rows in won.items()])
    rules = spark.createDataFrame([(feed, rule) for feed, names in RULES.items() for rule in names], "feed string, rule string")
    return union_all([rules, counts]).groupBy(*RULE).agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in won])


def _without_sql(feed: str, rule: str) -> str:
    """All three parent checks run anew, with one rule of one feed withdrawn."""
    def passes(name, rules):
        return " + ".join(r for r in rules if (name, r) != (feed, rule))

    return f"""SELECT '{feed}' AS feed, '{rule}' AS rule, * FROM (WITH
c AS (SELECT DISTINCT crime_id FROM police_flagged WHERE {passes('police', POLICE_RULES)} = 0 AND crime_id IS NOT NULL),
k AS (SELECT {', '.join(COURT_COLUMNS)} FROM court_flagged WHERE {passes('court', COURT_RULES)} = 0 AND case_id IS NOT NULL
  AND linked_crime_id IN (SELECT crime_id FROM c)
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY {_latest_order(COURT_COLUMNS, 'case_id')}) = 1),
r AS (SELECT DISTINCT record_id FROM corrections_flagged v WHERE {passes('corrections', CORRECTIONS_RULES)} = 0
  AND record_id IS NOT NULL AND EXISTS (SELECT 1 FROM k WHERE k.case_id = v.linked_case_id AND k.defendant_national_id = v.defendant_national_id))
SELECT (SELECT count(*) FROM c WHERE crime_id NOT IN (SELECT crime_id FROM accepted_crimes)) AS crimes,
  (SELECT count(*) FROM k WHERE case_id NOT IN (SELECT case_id FROM accepted_cases)) AS cases,
  (SELECT count(*) FROM r WHERE record_id NOT IN (SELECT record_id FROM accepted_records)) AS records)"""


RULE_COST_SQL = f"WITH {FEED_CTES_SQL}\n" + "\nUNION ALL\n".join(_without_sql(f, r) for f, rules in RULES.items() for r in rules)
