"""Packing documents into training sequences of a fixed number of tokens.

Sequences are bins and documents are items whose sizes are whole numbers up to the
sequence length.  So the packing is planned on the number of items of each size, a
table that never has more rows than a sequence has tokens, however large the corpus:

1. Dominance reduction (after Martello and Toth): where some set of items provably
   does at least as well with a large item as any other set could, that sequence is
   fixed for good and its items leave the instance.
2. What remains is packed best-fit, from the largest size to the smallest.

Every item then finds its place from its size and its rank among items of that size.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import read_table, stored

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# How the vocabulary splits text into words before merging bytes.
_WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# Pieces of one size and bucket are ranked together; buckets hold about this many.
BUCKET_PIECES = 200_000


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` file, for an encoder that is several times
    as fast.  Its merges must stand in the order of their ids, as they do in this
    family of vocabularies."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("corpus", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


def tokenize_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document into pieces of at most ``length`` tokens.

    A document's tokens are those of its text (none for NULL) and an end token.  Only
    the first piece of a long document is shorter than ``length``.  Returns doc_id,
    piece, start, length and ids_crc32 (of the ids as little-endian 32-bit numbers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer).encode
        for b in batches:
            rows, at = [], []
            for i, text in enumerate(b.column(1)):
                ids = array("I", encode(text.as_py() or "", allowed_special="all"))
                ids.append(END_OF_TEXT)
                n = len(ids)
                cuts = [0, *range(n % length or length, n + 1, length)]
                view = memoryview(ids)
                rows += [(k, s, e - s, zlib.crc32(view[s:e])) for k, (s, e) in enumerate(zip(cuts, cuts[1:]))] if n > length else [(0, 0, n, zlib.crc32(view))]
                at += [i] * (len(rows) - len(at))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.record_batch(
                [b.column(0).take(pa.array(at, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


class Places(NamedTuple):
    """Where ``count`` items of one size go, from rank ``rank`` on: ``each`` of them side
    by side in one sequence, beginning at ``offset``, then on to the next sequence."""

    size: int
    rank: int
    count: int
    each: int
    sequence: int
    offset: int


def _dominating(counts: np.ndarray, size: int, room: int) -> tuple[int, ...] | None:
    """The items that best fill the ``room`` beside an item of ``size``, if no other
    choice can be better; None if that cannot be told."""
    left = counts.copy()
    left[size] -= 1
    if room and left[room]:
        return (room,)  # fills the sequence exactly
    sizes = np.flatnonzero(left[:room + 1])
    if not len(sizes):
        return ()
    smallest = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
    largest = int(sizes[-1])
    if len(smallest) == 1 or smallest[:2].sum() > room:
        return (largest,)  # no two items fit
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two items fit.  The largest one with the largest that still fits beside
    # it beats any pair whose smaller item is no larger, or that fits into the largest.
    left[largest] -= 1
    beside = np.flatnonzero(left[:room - largest + 1])
    second = int(beside[-1]) if len(beside) else 0
    left[largest] += 1
    for small in sizes[sizes > second]:
        if 2 * small > room:
            break
        left[small] -= 1
        partner = int(np.flatnonzero(left[:room - small + 1]).max(initial=0))
        left[small] += 1
        if partner >= small and partner + small > largest:
            return None
    return (largest, second) if second else (largest,)


def plan_packing(counts: dict[int, int], length: int = SEQUENCE_TOKENS) -> list[Places]:
    """Places for ``counts[size]`` items of each size in as few sequences as possible."""
    left = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        left[size] += n
    rank, plan, sequences = np.zeros(length + 1, np.int64), [], 0

    def put(size: int, count: int, each: int, sequence: int, offset: int) -> None:
        plan.append(Places(size, int(rank[size]), count, each, sequence, offset))
        rank[size] += count
        left[size] -= count

    reduced = True
    while reduced:
        reduced = False
        for size in np.flatnonzero(left)[::-1]:
            size = int(size)
            while left[size] and (best := _dominating(left, size, length - size)) is not None:
                together = np.unique([size, *best], return_counts=True)
                n = int((left[together[0]] // together[1]).min())
                at = 0
                for item in (size, *best):
                    put(item, n, 1, sequences, at)
                    at += item
                sequences += n
                reduced = True

    open_: dict[int, list[tuple[int, int]]] = {}  # room to runs of (first sequence, number)
    for size in range(length, 0, -1):
        while left[size]:
            room = next((r for r in range(size, length) if open_.get(r)), length)
            if room == length:
                each = length // size
                first, n = sequences, max(1, -(-int(left[size]) // each))
                sequences += n
            else:
                first, n = open_[room].pop()
                each = room // size
            full = min(n, int(left[size]) // each)
            if full:
                put(size, full * each, each, first, length - room)
                open_.setdefault(room - each * size, []).append((first, full))
            if full < n and left[size]:
                rest = int(left[size])
                put(size, rest, rest, first + full, length - room)
                open_.setdefault(room - rest * size, []).append((first + full, 1))
                full += 1
            if full < n:
                open_[room].append((first + full, n - full))
    return plan


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    ``pieces`` needs the columns of :func:`tokenize_pieces` and is read more than once,
    so it should be a stored table.  An empty table gives an empty result.
    """
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `length` rows
    plan = sorted(plan_packing(sizes, length))
    table = np.array(plan, np.int64).reshape(-1, len(Places._fields)).T
    buckets = sum(sizes.values()) // BUCKET_PIECES + 1

    order = ["doc_id", "piece", "start", "ids_crc32"]
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    ahead = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = keyed.groupBy("length", "_bucket").count().select(
        "length", "_bucket", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*order)) - 1
    ranked = keyed.withColumn("_local", local).join(before, ["length", "_bucket"]).select(
        *pieces.columns, (F.col("_before") + F.col("_local")).alias("_rank"))

    names = [*pieces.columns, "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, _, each, sequence, offset = table
        keys = (size << 48) + first
        for b in batches:
            own, rank = b.column("length").to_numpy(), b.column("_rank").to_numpy()
            at = np.searchsorted(keys, (own << 48) + rank, side="right") - 1
            turn, place = np.divmod(rank - first[at], each[at])
            new = [pa.array(sequence[at] + turn), pa.array(offset[at] + place * own)]
            yield pa.record_batch([*b.columns[:-1], *new], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``documents`` and pack them into sequences of ``length`` tokens: one row
    per piece, with its place.  Repeated rows are packed like any others."""
    return pack_pieces(stored(tokenize_pieces(documents, tokenizer, length), "pieces"), length)


def default_tokenizer() -> str:
    """The vocabulary of the corpus, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document of the corpus."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
