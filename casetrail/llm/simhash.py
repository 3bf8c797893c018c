"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; each is the majority vote of that bit over the
XXH64 hashes of the document's word shingles.  Documents whose fingerprints differ in
at most ``radius`` bits are linked, and linked documents form groups.

The comparison is exact.  The 64 bits are cut into ``radius`` + 2 blocks: two
fingerprints within the radius agree on at least two whole blocks, so it is enough to
compare those that share a pair of blocks.  Fingerprints with the same pair lie in one
sorted run, which is compared tile by tile with exclusive-or and bit counts; a run is
sorted by population count, so tiles whose counts differ by more than the radius are
skipped.  A long run is cut into tiles of one population count each, and Spark deals the pairs
of tiles that may hold a link to different tasks.  A comparison yields a tree of links, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import component_roots
from .storage import join_groups, read_table, small_side, stored

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
TILE = 1024
# Fingerprints of a run that one task compares; longer runs are dealt out by pairs of tiles.
LONG_RUN = 1 << 15
# Hashes whose bits are counted at once, so that a long text needs no more memory.
VOTE_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space,
    shingles joined by one space, repeats counted.  A text of fewer words is one
    shingle; a text without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[shingle_words - 1:] or ends[-1:]
    starts = [0, *ends]
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hashed(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, last)), np.uint64, len(last)
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTE_CHUNK):
        part = hashes[at:at + VOTE_CHUNK].astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row of ``documents``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.record_batch([b.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of the linked positions a[i] and b[i] in ``parent``."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        np.minimum.at(parent, b, a)
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent[:] = up


def _links_in_runs(run: np.ndarray, prints: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint the position of the first one of its tree, where members of
    a run (equal ``run`` values stand together, sorted by population count) within the
    radius are linked."""
    parent = np.arange(len(prints))
    edges = np.flatnonzero(np.r_[True, run[1:] != run[:-1], True])
    lengths = np.diff(edges)
    short = np.repeat(lengths <= 32, lengths)
    for step in range(1, int(lengths[lengths <= 32].max(initial=1))):
        near = np.flatnonzero(short[:-step] & (run[step:] == run[:-step]))
        if not len(near):
            break
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= radius]
        _merge(parent, near, near + step)
    for start, n in zip(edges[:-1][lengths > 32], lengths[lengths > 32]):
        own = prints[start:start + n]
        counts = np.bitwise_count(own).astype(int)
        tree = np.arange(n)
        for i in range(0, n, tile):
            for j in range(i, n, tile):
                if counts[j] - counts[min(i + tile, n) - 1] > radius:
                    break
                a, b = np.nonzero(np.bitwise_count(own[i:i + tile, None] ^ own[None, j:j + tile]) <= radius)
                _merge(tree, a + i, b + j)
        parent[start:start + n] = tree + start
    return parent


def _deal_long_runs(keyed: DataFrame, radius: int, long_run: int) -> DataFrame:
    """``keyed`` (run, weight, fingerprint) with every run of more than ``long_run`` rows replaced
    by one run for each pair of its tiles that can hold a link.

    A tile has one weight (number of bits set) and at most half of ``long_run`` rows or so.  Two
    runs with one number by chance are compared together, which finds no wrong link."""
    slices = F.ceil(2 * F.col("n") / long_run).cast("int")
    long = keyed.groupBy("run", "weight").agg(F.count(F.lit(1)).alias("n")).groupBy("run").agg(
        F.sum("n").alias("rows"), F.map_from_entries(F.collect_list(F.struct("weight", slices))).alias("slices")).where(F.col("rows") > long_run)
    long = small_side(stored(long.select("run", "slices"), "long-runs"))
    own = F.struct(F.col("weight").alias("w"), F.pmod(F.xxhash64("fingerprint"), F.try_element_at("slices", F.col("weight"))).cast("int").alias("s"))

    def with_tiles_of(step: Column) -> Column:
        weight = F.col("weight") + step
        others = F.coalesce(F.try_element_at("slices", weight), F.lit(0))
        tiles = F.filter(F.transform(F.sequence(F.lit(0), others), lambda s: F.struct(weight.alias("w"), s.alias("s"))), lambda t: t.s < others)
        return F.transform(tiles, lambda t: F.xxhash64("run", F.least(own, t), F.greatest(own, t)))

    pairs = F.flatten(F.transform(F.sequence(F.lit(-radius), F.lit(radius)), with_tiles_of))
    runs = F.when(F.col("slices").isNull(), F.array("run")).otherwise(pairs)
    return keyed.join(long, "run", "left").select(F.explode(runs).alias("run"), "weight", "fingerprint")


def near_links(prints: DataFrame, radius: int = RADIUS, long_run: int = LONG_RUN) -> DataFrame:
    """Links (u, v) between the distinct values of ``prints.fingerprint`` that join
    exactly those within ``radius`` differing bits, directly or through others."""
    bounds = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(bounds, bounds[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    keyed = prints.withColumn("key", F.explode(keys)).select(
        F.xxhash64("key.pair", "key.bits").alias("run"), F.bit_count("fingerprint").alias("weight"), "fingerprint")
    runs = _deal_long_runs(keyed, radius, long_run).repartition("run").sortWithinPartitions("run", "weight", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(parts: list[np.ndarray]) -> pa.RecordBatch:
            run, own = np.concatenate(parts, axis=1)
            parent = _links_in_runs(run, own.view(np.uint64), radius)
            child = np.flatnonzero(parent != np.arange(len(parent)))
            return pa.record_batch([pa.array(own[child]), pa.array(own[parent[child]])], ["u", "v"])

        held: list[np.ndarray] = []  # from the start of the last run on
        for b in batches:
            if not b.num_rows:
                continue
            new = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in b.columns])
            before = held[-1][0, -1:] if held else new[0, :1]
            starts = np.flatnonzero(new[0] != np.concatenate([before, new[0, :-1]]))
            if len(starts):
                if held or starts[-1]:
                    yield found([*held, new[:, :starts[-1]]])
                held, new = [], new[:, starts[-1]:]
            held.append(new)
        if held:
            yield found(held)

    return runs.select("run", "fingerprint").mapInArrow(compare, "u long, v long")


def _linked(docs: DataFrame, first: Column, radius: int) -> DataFrame:
    """Each different fingerprint of ``docs`` with its number of rows, the aggregate ``first`` of
    them and ``root``, a fingerprint that all linked ones share: its own if there is no link."""
    distinct = stored(docs.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("group_size"), first.alias("first")), "distinct-fingerprints")
    roots = stored(component_roots(near_links(distinct.select("fingerprint"), radius)), "roots")
    joined = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return stored(joined.withColumn("root", F.coalesce("root", "fingerprint")), "linked-fingerprints")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``documents``: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that links lead to, itself included.

    A NULL or blank text has fingerprint 0 and is linked like any other.  Rows with a
    NULL doc_id are grouped too, but never name a group unless it has no other id.
    """
    docs = stored(fingerprints(documents, shingle_words), "fingerprints")
    linked = _linked(docs, F.min("doc_id"), radius)
    least = stored(linked.groupBy("root").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("group_size")), "groups")
    groups = stored(join_groups(linked.select("root", "fingerprint", F.col("group_size").alias("rows")), least, "root").select(
        "fingerprint", F.col("rows").alias("group_size"), "component_id"), "fingerprint-groups")
    return join_groups(docs, groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``documents`` with exactly one row of each group: the one with the smallest doc_id, or
    one without a doc_id if the group has no other.

    A row is known by its doc_id and a hash of its text, so rows of different groups may
    share a doc_id.  The texts stay where they are: what is sent around is the list of rows to
    drop, and only rows that occur more than once are moved.
    """
    text_hash = F.xxhash64("text")
    rows = documents.select(F.struct("doc_id", text_hash.alias("text_hash")).alias("doc_id"), "text")
    docs = stored(fingerprints(rows, shingle_words), "fingerprints").select("doc_id.*", "fingerprint")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint", "text_hash"))
    firsts = _linked(docs, first, radius).groupBy("root").agg(F.min("first").alias("first"))
    kept = firsts.select(F.col("first.doc_id").alias("doc_id"), F.col("first.text_hash").alias("text_hash"), F.lit(1).alias("keep"), F.lit(0).alias("n"))
    both = docs.select("doc_id", "text_hash", F.lit(0).alias("keep"), F.lit(1).alias("n")).unionByName(kept)
    known = both.groupBy("doc_id", "text_hash").agg(F.max("keep").alias("_keep"), F.sum("n").alias("_n"))
    listed = stored(known.where("_keep = 0 or _n > 1").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_keep"), "listed-rows")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_hash == F.col("_hash"))
    single = documents.join(small_side(listed), same, "left_anti")
    repeated = listed.where("_keep = 1")
    if repeated.isEmpty():
        return single
    once = documents.join(small_side(repeated), same, "left_semi").withColumn("_hash", text_hash)
    return single.unionByName(once.dropDuplicates(["doc_id", "_hash"]).drop("_hash"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
