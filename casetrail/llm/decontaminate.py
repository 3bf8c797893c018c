"""Finding benchmark items that leaked into training documents.

The test items are held in an inverted index, and every passage of every document is a
query against it: BM25, where an item's score is its share of the score that the item
would give itself, so that one threshold fits short and long items.

Each word has a posting list of the items that hold it, cut into blocks of which the greatest
impact is known (block-max WAND).  A passage's words are taken from the weakest to the
strongest; those that together stay below the threshold cannot make an item a hit, so only the
lists of the others, which are the short ones, are read.  Blocks that cannot reach the threshold
are passed over, and the items of the rest are scored.  What scores above the threshold counts
as a leak if both the question and the answer really stand in the passage.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .storage import read_table, stored

THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE_WORDS = 5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
# Items of up to this many words are looked for in passages of twice that length; longer ones in
# passages four times as long, and so on, so that one long item does not lengthen all passages.
SHORT_ITEM = 64
# Characters of test items in one index; more items make more indexes with common word counts,
# each of which all documents are run against.
INDEX_CHARS = 20_000_000
# Words whose greatest impacts together stay below this share of the threshold are not looked up:
# they are the frequent ones, with the longest lists.  What they could add is allowed for.
WEAK_SHARE = 0.05
# Passages that are looked up at once have up to this many words, and as many bounds (passages
# times blocks).  Each takes some hundred bytes of working memory.
BOUND_CELLS = 100_000
# Bytes of text that are searched at once.  A batch of rows can hold any amount; a longer text
# is a portion of its own.
PORTION_BYTES = 1_000_000

_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def passage_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII bytes, A-Z in
    lower case."""
    return (text or b"").translate(_PLAIN).split()


def covered(part: tuple, shingles: set[tuple], n: int = SHINGLE_WORDS) -> float:
    """Share of the words of ``part`` that stand in a run of ``n`` words found in
    ``shingles``; a shorter part counts as one run, an empty one as covered."""
    if not len(part):
        return 1.0
    n, seen, end = min(n, len(part)), 0, 0
    for i in range(len(part) - n + 1):
        if tuple(part[i:i + n]) in shingles:
            seen += i + n - max(end, i)
            end = i + n
    return seen / len(part)


class WordCounts(NamedTuple):
    """What BM25 knows of all items: their number, their mean length and, for the words at hand,
    the number of items that hold each."""

    items: int
    mean_words: float
    holding: dict[bytes, int]


def count_words(items: list[list[bytes]]) -> WordCounts:
    return WordCounts(len(items), sum(map(len, items)) / max(1, len(items)), Counter(chain.from_iterable(map(set, items))))


class Postings:
    """Posting lists of items of similar length; an item is the array of its word numbers."""

    def __init__(self, items: list[np.ndarray], rarity: np.ndarray, mean_words: float):
        self.longest = max(map(len, items))
        of_item, of_term, impacts = [], [], []
        for i, words in enumerate(items):
            terms, tf = np.unique(words, return_counts=True)
            raw = rarity[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words) / mean_words))
            of_item.append(np.full(len(terms), i, np.int32))
            of_term.append(terms)
            impacts.append(raw / raw.sum())
        # By item, to score one; by word, to find which items hold it.
        self.item_terms, self.item_impacts = np.concatenate(of_term), np.concatenate(impacts)
        self.item_starts = np.cumsum([0, *map(len, of_term)])
        items_of = np.concatenate(of_item)
        order = np.lexsort((items_of, self.item_terms))
        terms, blocks, own = self.item_terms[order], items_of[order] // BLOCK_ITEMS, self.item_impacts[order]
        first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1])])
        self.block, self.block_max = blocks[first], np.maximum.reduceat(own, first)
        self.list_starts = np.searchsorted(terms[first], np.arange(len(rarity) + 1))
        self.term_max = np.zeros(len(rarity))
        np.maximum.at(self.term_max, terms[first], self.block_max)
        self.n_items, self.n_blocks = len(items), -(-len(items) // BLOCK_ITEMS)

    def search(self, queries: list[np.ndarray], threshold: float) -> Iterator[tuple[int, int, float]]:
        """(query, item, score) of all scores that reach the threshold; a query is an array of
        different word numbers in order."""
        turn = max(1, BOUND_CELLS // max(self.n_blocks, 2 * self.longest))
        for start in range(0, len(queries), turn):
            for q, block in self._blocks(queries[start:start + turn], threshold - 1e-9):
                yield from ((start + q, i, score) for i, score in self._score(queries[start + q], block) if score >= threshold)

    def _blocks(self, queries: list[np.ndarray], least: float) -> Iterator[tuple[int, int]]:
        """The (query, block) in which an item may score ``least``."""
        words = np.concatenate(queries)
        query = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
        bound = self.term_max[words]
        known = bound > 0
        words, query, bound = words[known], query[known], bound[known]
        order = np.lexsort((bound, query))
        words, query, bound = words[order], query[order], bound[order]
        reach = np.cumsum(bound)
        reach -= np.r_[0, reach][np.searchsorted(query, query)]
        weak = reach < least * WEAK_SHARE
        spare = np.bincount(query[weak], bound[weak], len(queries))
        words, query = words[~weak], query[~weak]
        starts, sizes = self.list_starts[words], self.list_starts[words + 1] - self.list_starts[words]
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        cells = np.repeat(query * self.n_blocks, sizes) + self.block[at]
        bounds = np.bincount(cells, self.block_max[at], len(queries) * self.n_blocks).reshape(len(queries), -1)
        return zip(*np.nonzero((bounds > 0) & (bounds + spare[:, None] >= least)))

    def _score(self, query: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        first, last = block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, self.n_items)
        starts = self.item_starts[first:last + 1]
        terms = self.item_terms[starts[0]:starts[-1]]
        there = query.take(np.searchsorted(query, terms), mode="clip") == terms
        return enumerate(np.add.reduceat(there * self.item_impacts[starts[0]:starts[-1]], starts[:-1] - starts[0]), first)


class ItemIndex:
    """An index of test items: rows of (item_id, question, answer).  ``counts`` are needed if
    there are more items than these."""

    def __init__(self, items: list[tuple], threshold: float = THRESHOLD, counts: WordCounts | None = None):
        parsed = [(i, passage_words((q or "").encode()), passage_words((a or "").encode())) for i, q, a in items]
        parsed = sorted((p for p in parsed if p[1] or p[2]), key=lambda p: (len(p[1]) + len(p[2]), p[1], p[2]))
        counts = counts or count_words([q + a for _, q, a in parsed])
        self.threshold = threshold
        self.terms = {t: i for i, t in enumerate(counts.holding)}
        held = np.array(list(counts.holding.values()), float)
        rarity = np.log(1 + (counts.items - held + 0.5) / (held + 0.5))
        self.ids = [p[0] for p in parsed]
        self.parts = [tuple(np.array([self.terms[w] for w in part], np.int32) for part in p[1:]) for p in parsed]
        self.groups: list[tuple[int, Postings]] = []  # with the number of their first item
        sizes = [len(q) + len(a) for q, a in self.parts]
        start, most = 0, SHORT_ITEM
        while start < len(sizes):
            end = bisect_right(sizes, most)
            if end > start:
                self.groups.append((start, Postings([np.concatenate(p) for p in self.parts[start:end]], rarity, counts.mean_words)))
            start, most = end, most * 4

    def leaks(self, texts: list[bytes | None], overlap: float = OVERLAP) -> list[dict[int, tuple[float, float, float]]]:
        """For each text its leaked items, with score, question and answer overlap.

        The texts are searched in portions, so that the memory needed does not grow with their number."""
        found, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or b"")
            if size >= PORTION_BYTES or end == len(texts):
                found += self._leaks(texts[start:end], overlap)
                start, size = end, 0
        return found

    def _leaks(self, texts: list[bytes | None], overlap: float) -> list[dict[int, tuple[float, float, float]]]:
        """``leaks`` of one portion.

        Passages are twice as long as the longest item of a group and overlap by half, so every
        item lies whole in one.  A text of any length is read to its end.
        """
        find = self.terms.get
        docs = [np.fromiter(map(find, passage_words(t), repeat(-1)), np.int32) for t in texts]
        found: list[dict[int, tuple[float, float, float]]] = [{} for _ in texts]
        for first, postings in self.groups:
            step = postings.longest
            at = [(d, s) for d, words in enumerate(docs) for s in range(0, max(1, len(words) - step), step)]
            if not at:
                continue
            queries = [_different(docs[d][s:s + 2 * step]) for d, s in at]
            last, runs = None, {}
            for q, item, score in postings.search(queries, self.threshold):
                if q != last:
                    last, runs = q, {}
                    d, s = at[q]
                    words = docs[d][s:s + 2 * step].tolist()
                shares = []
                for part in self.parts[first + item]:
                    n = min(SHINGLE_WORDS, len(part)) or 1
                    if n not in runs:
                        runs[n] = set(zip(*(words[i:] for i in range(n))))
                    shares.append(covered(part.tolist(), runs[n]))
                if min(shares) >= overlap:
                    found[d][first + item] = max(found[d].get(first + item, (0.0, 0.0, 0.0)), (float(score), *shares))
        return found


def _different(words: np.ndarray) -> np.ndarray:
    """The different known word numbers of a passage."""
    words = np.sort(words)
    new = words >= 0
    new[1:] &= words[1:] != words[:-1]
    return words[new]


def _indexes(items: DataFrame, threshold: float) -> Iterator[ItemIndex]:
    """The items, by hash, in indexes of a bounded size.  A word counts alike in all of them."""
    size = items.agg(F.sum(F.length("question") + F.length("answer"))).first()[0] or 0
    n = size // INDEX_CHARS + 1
    if n == 1:
        yield ItemIndex([tuple(r) for r in items.collect()], threshold)
        return

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                words = passage_words(text)
                if words:
                    held = list(set(words))
                    yield pa.record_batch([pa.array([part] * len(held), pa.int64()), pa.array(held, pa.binary()),
                                           pa.array([len(words)] + [0] * (len(held) - 1), pa.int64())], ["part", "word", "words"])

    part = F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(n))
    texts = items.select(part.alias("part"), F.concat_ws(" ", "question", "answer").cast("binary").alias("text"))
    words = stored(texts.mapInArrow(words_of, "part long, word binary, words long"), "item-words")
    total, length = words.agg(F.count_if(F.col("words") > 0), F.sum("words")).first()
    holding = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    for i in range(n):
        own = words.where(F.col("part") == i).select("word").distinct().join(holding, "word").collect()
        counts = WordCounts(total, length / total, {bytes(r.word): r.n for r in own})
        yield ItemIndex([tuple(r) for r in items.where(part == i).collect()], threshold, counts)


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items as item_id, question and answer, where a table has only their text: the last
    sentence is the answer, all before it the question."""
    pattern = r"(?s)^(.*[.!?])\s+(\S.*)$"
    text = F.coalesce("text", F.lit(""))
    cut = text.rlike(pattern)
    return benchmark.select(
        "item_id", F.when(cut, F.regexp_extract(text, pattern, 1)).otherwise(text).alias("question"),
        F.when(cut, F.regexp_extract(text, pattern, 2)).otherwise("").alias("answer"))


def find_leaks(documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for every test item
    found in a document.

    ``items`` has item_id, question and answer, where NULL counts as empty; an item
    without words matches nothing.  Clean, empty and NULL texts give no row; repeated
    rows of either table repeat in the result.
    """
    items = items.select("item_id", F.coalesce("question", F.lit("")).alias("question"), F.coalesce("answer", F.lit("")).alias("answer"))
    doc_kind, item_kind = documents.schema["doc_id"].dataType.simpleString(), items.schema["item_id"]
    schema = f"doc_id {doc_kind}, item_id {item_kind.dataType.simpleString()}, score double, question_overlap double, answer_overlap double"
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))

    def against(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                hits = [(d, index.ids[i], *x) for d, found in enumerate(index.leaks(b.column(1).to_pylist())) for i, x in found.items()]
                if hits:
                    doc, item, *shares = zip(*hits)
                    yield pa.record_batch([b.column(0).take(pa.array(doc)), pa.array(item, to_arrow_type(item_kind.dataType)), *map(pa.array, shares)],
                                          ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        return rows.mapInArrow(run, schema)

    return reduce(DataFrame.union, map(against, _indexes(items, threshold)))


def drop_leaks(documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that hold a test item; no row is moved for it.  Documents with
    a NULL or empty text stay, and repeated rows stay or go together."""
    at = documents.columns.index("text")
    for index in _indexes(items, threshold):
        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for b in batches:
                texts = pc.cast(b.column(at), pa.binary()).to_pylist()
                yield b.filter(pa.array([not found for found in index.leaks(texts)], pa.bool_()))
        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the documents of the corpus."""
    return find_leaks(read_table(spark, data_dir, "documents"), question_and_answer(read_table(spark, data_dir, "benchmark")))
