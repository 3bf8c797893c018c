"""Messages that break a blocking rule, set aside for their senders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .feeds import CLEANSERS, FEED_CTES_SQL, FEED_KEYS_BY_NAME, RULES


def quarantine(feeds: dict[str, DataFrame], path: str) -> DataFrame:
    """Write rejected messages as received, with ``broken_rules``, to one folder per feed under
    ``path``; return how many there are per feed, business ID and set of broken rules.

    ``is_corrected`` tells that another message with the same ID breaks no rule.
    """
    reports = []
    for feed, key in FEED_KEYS_BY_NAME.items():
        messages = feeds[feed].select("*", F.struct("*").alias("_message"))
        broken = F.concat_ws(",", *[F.when(F.col(r) == 1, F.lit(r)) for r in sorted(RULES[feed])])
        judged = CLEANSERS[feed](messages, keep=["_message"]).select(F.col(key).alias("business_id"), broken.alias("broken_rules"), "_message")
        judged.where("broken_rules <> ''").select("_message.*", "broken_rules").write.parquet(f"{path}/{feed}")
        # Few sets of rules are left per ID once counted, also for an ID with many messages.
        counts = judged.groupBy("business_id", "broken_rules").agg(F.count(F.lit(1)).alias("messages"))
        valid = F.bool_or(F.col("broken_rules") == "").over(Window.partitionBy("business_id"))
        reports.append(counts.select(F.lit(feed).alias("feed"), "*", valid.alias("is_corrected")).where("broken_rules <> ''"))
    return reduce(DataFrame.unionByName, reports)


def _rejects_sql(feed: str) -> str:
    rules = ", ".join(f"CASE WHEN {r} = 1 THEN '{r}' END" for r in sorted(RULES[feed]))
    return f"""SELECT '{feed}' AS feed, business_id, broken_rules, count(*) AS messages, any_value(ok) AS is_corrected FROM (
  SELECT *, bool_or(broken_rules = '') OVER (PARTITION BY business_id) AS ok FROM (
    SELECT {FEED_KEYS_BY_NAME[feed]} AS business_id, concat_ws(',', {rules}) AS broken_rules FROM {feed}_flagged))
WHERE broken_rules <> '' GROUP BY ALL"""


REJECT_QUARANTINE_SQL = f"WITH {FEED_CTES_SQL}\n" + "\nUNION ALL\n".join(map(_rejects_sql, FEED_KEYS_BY_NAME))
