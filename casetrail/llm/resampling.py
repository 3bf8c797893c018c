"""Choosing documents that resemble a target text collection.

Each document gets an importance weight: the mean, over its runs of words, of how much more
frequent the run's hash bucket is in the target than in the corpus.  Random noise is added to
the weight, so that taking the highest scores draws documents without replacement in
proportion to their importance.

The cut between drawn and undrawn is found without sorting the corpus.  A quantile sketch
gives a narrow bracket of scores around it; an exact count of the scores above the bracket
shows whether the cut lies inside, and widens the bracket if not.  Only the bracket is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import number_rows
from .storage import read_table, stored

BUCKETS = 10_000
LONGEST_RUN = 2
# Gains and noise are natural logarithms in thousandths, rounded down.
SCALE = 1000
SEED = 7
PERCENT = 25
LEAST_WORDS = 20
# Share of the rows on either side of the cut that the first bracket is meant to hold.
HALF_BRACKET = 0.002

# Bytes of words: digits, letters (A-Z lower-cased) and all beyond ASCII.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def run_buckets(text: bytes | None, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of every run of 1 to ``longest``
    consecutive words, joined by one space."""
    words = (text or b"").translate(_WORD_BYTES).split()
    hashes = list(map(crc32, words))
    found = [np.array(hashes, np.uint32)]
    following = [b" " + w for w in words] if longest > 1 else []
    for length in range(1, longest):
        # The checksum of a run continues that of the run without its last word.
        hashes = list(map(crc32, islice(following, length, None), hashes))
        found.append(np.array(hashes, np.uint32))
    return len(words), np.concatenate(found) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many runs of words of all ``texts.text`` fall in each bucket.

    A task keeps one counter per bucket, so ``buckets`` bounds what it sends on and what
    reaches the driver, however many texts there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(run_buckets(text.as_py(), buckets, longest)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of its smoothed share in the target over that in the corpus."""
    size = float(len(corpus))
    corpus_total, target_total = corpus.sum() + size, target.sum() + size
    return np.array([
        math.floor(SCALE * math.log((t + 1.0) * corpus_total / ((s + 1.0) * target_total)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def importance_weights(documents: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """doc_id, n_words, n_features (runs of words) and weight (their mean gain, rounded down;
    0 without any) of every row of ``documents``.  A NULL text has no words."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1)):
                n_words, found = run_buckets(text.as_py(), len(gains), longest)
                rows[:, i] = n_words, len(found), int(gains[found].sum()) // max(len(found), 1)
            yield pa.record_batch([batch.column(0), *map(pa.array, rows)], ["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def draw_noise(identifier: Column, seed: int = SEED) -> Column:
    """Gumbel noise that depends on nothing but the seed and the identifier."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(identifier.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((h + 0.5) / F.lit(2.0 ** 32)))).cast("long")


def highest(scored: DataFrame, percent: int, order: str = "score", tie: str = "doc_id") -> Column:
    """A condition that holds for ``percent`` % of the rows of ``scored`` (rounded down): those
    with the highest ``order``, and of equal ones those with the smaller ``tie`` (NULL last).

    ``scored`` is read several times, so it should be a stored table.  Rows equal in both
    columns to the last one taken are taken too.
    """
    half = HALF_BRACKET
    while True:
        # The share below the cut, less and plus half a bracket.
        edges = [max(0.0, 1 - percent / 100 - half), min(1.0, 1 - percent / 100 + half)]
        sketch = F.percentile_approx(order, F.array(*map(F.lit, edges)), F.lit(int(4 / half)))
        total, edges_found = scored.agg(F.count(F.lit(1)), sketch).first()
        take = percent * total // 100
        if not take:
            return F.lit(False)
        low, high = edges_found
        above, within = scored.agg(F.count_if(F.col(order) > high), F.count_if(F.col(order).between(low, high))).first()
        if above < take <= above + within:
            break
        half *= 4
    bracket = scored.where(F.col(order).between(low, high)).select(order, tie)
    placed = number_rows(bracket, [F.col(order).desc(), F.col(tie).asc_nulls_last()], "_position")
    cut, last = placed.where(F.col("_position") == take - above).select(order, tie).first()
    at_cut = F.lit(True) if last is None else F.coalesce(F.col(tie) <= last, F.lit(False))
    return (F.col(order) > cut) | ((F.col(order) == cut) & at_cut)


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, so that they
    resemble the texts of ``target``.

    One row per row of ``documents``: doc_id, n_words, n_features, weight, score and drawn.
    Documents with a NULL or empty text have weight 0 and are never drawn, like all short ones.
    Repeated rows are documents of their own, with equal scores; a NULL doc_id comes last among
    equal scores.  Other columns are neither read nor returned.
    """
    gains = bucket_gains(bucket_counts(documents, buckets, longest), bucket_counts(target, buckets, longest))
    weighed = importance_weights(documents, gains, longest)
    scored = stored(weighed.withColumn("score", F.col("weight") + draw_noise(F.col("doc_id"), seed)), "importance")
    enough = F.col("n_words") >= least_words
    return scored.withColumn("drawn", enough & highest(scored.where(enough), percent))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the corpus that resembles the benchmark texts, ranked by score; documents
    that are not drawn are listed without a rank."""
    draw = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = number_rows(draw.where("drawn").select(*columns), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return ranked.unionByName(draw.where("not drawn").select(*columns, F.lit(None).cast("long").alias("rank")))
