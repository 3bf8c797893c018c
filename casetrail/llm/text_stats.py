"""Statistics of whole texts as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"


def text_words(text: Column) -> Column:
    """Words between ASCII white space, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _count(text: Column, characters: str) -> Column:
    """How many characters of a class a text has."""
    return F.length(text) - F.length(F.regexp_replace(text, characters + "+", ""))


def given(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """Number of words that stand in a run of ``window`` words found twice or more."""

    def spread(starts: Column) -> Column:  # sorted starts of repeated runs: words covered
        return F.aggregate(
            F.transform(starts, lambda s, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - s, F.lit(window)))),
            F.lit(0), lambda n, x: n + x)

    def in_order(runs: Column) -> Column:  # (hash, start) sorted: starts of repeated runs
        twice = F.filter(runs, lambda r, k: r.h.eqNullSafe(F.get(runs, k - 1).h) | r.h.eqNullSafe(F.get(runs, k + 1).h))
        return given(F.sort_array(F.transform(twice, lambda r: r.i)), spread)

    def of_runs(hashes: Column) -> Column:
        # Most texts repeat no run at all, which a set tells without sorting.
        paired = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            given(F.sort_array(paired), in_order))

    # Hashes of runs of 1, 2, 4, ... words, each made of two of the one before.
    def hashes_of(single: Column, length: int) -> Column:
        def double(h: Column, half: int) -> Column:
            if half == length:
                return of_runs(h)
            longer = F.transform(F.slice(h, 1, F.greatest(F.size(h) - half, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + half)))
            return given(longer, lambda g: double(g, 2 * half))
        return double(single, 1)

    return given(F.transform(words, lambda w: F.xxhash64(w)), lambda h: hashes_of(h, window))


def with_text_stats(documents: DataFrame, text: str = "text", repeats: bool = True) -> DataFrame:
    """Add one struct column ``_stats`` of whole numbers about each whole text:

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in runs of
    eight found twice or more), n_distinct (different words), n_upper (letters A-Z) and
    n_marks (exclamation marks).  All are 0 for an empty or NULL text.  Repeated runs take
    the most time; without ``repeats`` they are not looked for and count as 0.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))

    def stats(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count(t, SYMBOLS).cast("long").alias("n_symbols"),
            given(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            (repeated_words(words) if repeats else F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            _count(t, "[A-Z]").cast("long").alias("n_upper"),
            _count(t, "!").cast("long").alias("n_marks"),
        )

    # A generator is computed once per row; a plain expression could be copied into every
    # later use of its fields.
    return documents.select("*", F.explode(F.transform(F.array(text_words(t)), stats)).alias("_stats"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int, among: Column | None = None) -> DataFrame:
    """doc_id, text and ``label`` of about ``most`` labelled documents at most.

    Rows are chosen by a hash of their id, so the choice is the same on every run; ``most``
    bounds what fitting costs and what is sent to every task.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("_label"))
    if among is not None:
        known = known.where(among)
    share = -(-known.count() // most)
    if share > 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
