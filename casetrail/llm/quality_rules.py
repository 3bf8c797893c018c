"""Quality rules learned from labelled documents.

The rules form a decision list: each is a conjunction of thresholds on a document's
statistics, and the first that fits rejects the document.  They are learned by
sequential covering.  A rule grows, condition by condition, by what separates bad from
good documents best; it is pruned on labelled documents that it has not seen; and what
it covers is set aside before the next rule is sought.  A rule that is not precise enough
is dropped, and the next one begins with another condition.  Every step is an aggregation
over the labelled statistics, and the result is an ordinary conditional expression that
can be read, stored and run on any table.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table, stored
from .text_stats import labelled_sample, with_text_stats

# Labelled documents that rules are learned from, at most.
LABELLED_ROWS = 20_000
CUTS = 24
MAX_RULES = 8
MAX_CONDITIONS = 3
# A rule must reject this share of bad documents among those it covers when pruned.
MIN_PRECISION = 0.98
MIN_COVERED = 5

# What the rules may test, each from the text statistics.
MEASURES = {
    "symbols_per_word": "_stats.n_symbols / greatest(_stats.n_words, 1)",
    "chars_per_word": "_stats.word_chars / greatest(_stats.n_words, 1)",
    "duplicate_lines": "_stats.n_dup_lines / greatest(_stats.n_words, 1)",
    "repeated_share": "_stats.n_repeat_words / greatest(_stats.n_words, 1)",
    # Close to 1 for prose of any length, low where few words recur.
    "vocabulary": "ln(_stats.n_distinct + 1) / ln(_stats.n_words + 2)",
    "upper_share": "_stats.n_upper / greatest(_stats.word_chars, 1)",
    "marks_per_word": "_stats.n_marks / greatest(_stats.n_words, 1)",
}


class Condition(NamedTuple):
    measure: str
    above: bool
    cut: float

    def column(self, measures: dict[str, Column]) -> Column:
        value = measures[self.measure]
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def _fits(rule: Rule, measures: dict[str, Column]) -> Column:
    return reduce(Column.__and__, (c.column(measures) for c in rule), F.lit(True))


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information that a condition adds about the bad documents it still covers."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(measured: DataFrame) -> list[Rule]:
    """Learn rules from a table with the columns of :data:`MEASURES`, ``_label`` (0: bad)
    and ``_prune`` (whether a row is kept for pruning).  Without bad rows, or if no rule is
    precise enough, the list is empty."""
    names = list(MEASURES)
    measures = {m: F.col(m) for m in names}
    quantiles = measured.agg(*[F.percentile_approx(m, [k / CUTS for k in range(1, CUTS)], 1000).alias(m) for m in names]).first()
    cuts = {m: sorted(set(quantiles[m] or [])) for m in names}

    def cuts_below(measure: str) -> Column:
        return F.size(F.filter(F.lit(cuts[measure]), lambda c: c < F.col(measure)))

    binned = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), cuts_below(m).alias("bin")) for m in names if cuts[m]
    ])) if any(cuts.values()) else None
    bad, good = F.count_if(F.col("_label") == 0), F.count_if(F.col("_label") != 0)
    rules: list[Rule] = []
    # Measures and sides that began a rule that was not precise enough on the rows left.
    tried: set[tuple[str, bool]] = set()
    left = measured
    while binned is not None and len(rules) < MAX_RULES:
        rule: Rule = ()
        first = None
        for _ in range(MAX_CONDITIONS):
            grown = left.where(~F.col("_prune") & _fits(rule, measures))
            bins = grown.select("_label", binned.alias("b")).groupBy("b.measure", "b.bin").agg(bad.alias("bad"), good.alias("good")).collect()
            best, choice = 0.0, None
            for m in names:
                own = {r["bin"]: (r["bad"], r["good"]) for r in bins if r["measure"] == m}
                total = [sum(x) for x in zip(*own.values())] or [0, 0]
                if not total[0]:
                    continue
                below = [0, 0]
                for k, cut in enumerate(cuts[m]):
                    below = [a + b for a, b in zip(below, own.get(k, (0, 0)))]
                    for above, (p, n) in ((False, below), (True, (total[0] - below[0], total[1] - below[1]))):
                        if p >= MIN_COVERED and (rule or (m, above) not in tried) and (g := _gain(p, n, *total)) > best + 1e-9:
                            best, choice = g, Condition(m, above, float(cut))
            if choice is None:
                break
            first = first or choice[:2]
            # A tighter cut on the same side takes the place of the earlier one.
            rule = (*(c for c in rule if c[:2] != choice[:2]), choice)
        if not rule:
            break
        # Keep the beginning of the rule that does best on rows it was not grown on.
        starts = [rule[:k] for k in range(1, len(rule) + 1)]
        seen = left.where("_prune").agg(*[
            F.count_if(_fits(r, measures) & (F.col("_label") == v)).alias(f"{k}_{v}") for k, r in enumerate(starts) for v in (0, 1)
        ]).first()
        worth = [((seen[f"{k}_0"] - seen[f"{k}_1"]) / max(1, seen[f"{k}_0"] + seen[f"{k}_1"]), -k) for k in range(len(starts))]
        k = -max(worth)[1]
        if seen[f"{k}_0"] < MIN_PRECISION * max(1, seen[f"{k}_0"] + seen[f"{k}_1"]):
            tried.add(first)
            continue
        rules.append(starts[k])
        tried.clear()
        left = left.where(~_fits(starts[k], measures))
    return rules


def fit_quality_rules(documents: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> list[Rule]:
    """Learn rules from the documents that ``labels`` (doc_id, quality) marks, about
    ``most`` of them; a third is kept for pruning.  Those that :func:`too_poor` rejects need
    no rule and are left out."""
    sample = with_text_stats(labelled_sample(documents, labels, "quality", most)).where(~too_poor()).select(
        *[F.expr(e).alias(m) for m, e in MEASURES.items()], "_label", (F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0).alias("_prune"))
    return learn_rules(stored(sample, "labelled-measures").coalesce(4))


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that a row with ``_stats`` fits, NULL if none does."""
    measures = {m: F.expr(e) for m, e in MEASURES.items()}
    chain = F
    for rule in rules:
        chain = chain.when(_fits(rule, measures), F.lit(" and ".join(map(str, rule))))
    return chain.otherwise(F.lit(None)) if rules else F.lit(None).cast("string")


def too_poor(min_words: int = 20, repeated_percent: int = 30) -> Column:
    """Whether a row with ``_stats`` is too short or repeats itself too much for any use."""
    s = F.col("_stats")
    return (s.n_words < min_words) | (100 * s.n_repeat_words > repeated_percent * s.n_words)


def judge_quality(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every row of ``documents`` with ``_stats``, ``_failed`` (too short or repetitive) and
    ``_rule``, the learned rule that rejects it, if any."""
    return with_text_stats(documents).withColumns({"_failed": too_poor(), "_rule": first_rule(rules)})


def keep_quality(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``documents`` that pass; a NULL or empty text does not."""
    return judge_quality(documents, rules).where(~F.col("_failed") & F.col("_rule").isNull()).select(*documents.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the corpus by rules learned from its labels."""
    documents = read_table(spark, data_dir, "documents")
    rules = fit_quality_rules(documents, read_table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_quality(documents.select("doc_id", "text"), rules).select(
        "doc_id", *[f"_stats.{c}" for c in counts], F.col("_failed").alias("base_failed"),
        (~F.col("_failed") & F.col("_rule").isNull()).alias("kept"), F.col("_rule").alias("rule"))
