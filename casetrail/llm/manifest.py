"""A Merkle manifest of a dataset: one digest that fixes every row, and a proof per row.

Each document is a leaf.  The leaves of a partition, in order, are hashed in runs of ``RUN``,
the results again, and so on until one node is left; the partitions' last nodes are hashed in
the same way to one root.  A document's proof holds its siblings on the way up: whoever has the
document, the proof and the root can check that the document is unchanged.

Only every ``STORED_EVERY``th level is stored.  Nodes are kept in aligned blocks of
``RUN ** STORED_EVERY``, each below one node of the next stored level, so a task regenerates
the levels between from one block, emits the siblings of its nodes and forgets them.  A block
is all that a task holds, however large a partition is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ..operators.keys import number_rows
from .storage import read_table, stored

RUN = 8
STORED_EVERY = 3
BLOCK = RUN ** STORED_EVERY
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class Manifest:
    """The stored levels of every partition's tree, leaves first, and the levels of the tree
    over the partitions' last nodes.  A level has the columns tree, pos (from 0) and node."""

    levels: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole dataset; None if it has no rows."""
        last = self.top[-1].first()
        return last and last.alone


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of a row's fields in order, each ``-`` if NULL, else its length in bytes, a colon
    and its text, so that no two different rows are written alike."""
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in
             (c.cast("string") for c in fields.values())]
    return F.sha2(F.concat(*parts), 256)


def _digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """The levels above ``nodes``, itself first: up to the single last node if they are a
    ``whole`` tree, else up to the next stored level."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= STORED_EVERY:
        below = levels[-1]
        levels.append([_digest(below[i:i + RUN]) for i in range(0, len(below), RUN)])
    return levels


def _blocks(level: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """One row per aligned block: tree, block and the ``fields`` of its nodes in order."""
    block = (F.col("pos") / BLOCK).cast("long")
    return level.groupBy("tree", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "node", *fields))).alias("nodes"))


def _next_level(level: DataFrame) -> DataFrame:
    """The next stored level.  ``alone`` is what a node would be if its block were the whole
    tree, which shows only when the level has turned out to have one node."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            up, alone = [], []
            for block in batch.column(2):
                nodes = block.as_py()
                digests = [n["node"] for n in nodes]
                up.append(_levels(digests, False)[-1][0])
                alone.append(nodes[0]["alone"] if len(nodes) == 1 else _levels(digests, True)[-1][0])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(up, pa.string()), pa.array(alone, pa.string())],
                                  ["tree", "pos", "node", "alone"])

    return stored(_blocks(level, ("alone",)).mapInArrow(climb, "tree string, pos long, node string, alone string"), "manifest")


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """All stored levels above and including ``leaves``, up to one node per tree."""
    levels = [leaves]
    while levels[-1].agg(F.max("pos")).first()[0]:
        levels.append(_next_level(levels[-1]))
    return levels


def build_manifest(leaves: DataFrame) -> Manifest:
    """Store the manifest of ``leaves``, one row per document with the columns

    partition: the tree that the document belongs to (NULL is a partition like any other, and
    the first), doc_id: its place there (NULL first, equal ones by digest), leaf: its digest, and
    found: the digest of the document as it is now, if that may differ, else NULL.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("partition").cast("string")), F.lit("")).alias("tree")
    order = [F.asc_nulls_first("doc_id"), F.asc("leaf")]
    numbered = number_rows(leaves.select(tree, "doc_id", "leaf", "found"), order, "place", within=["tree"])
    levels = _grow(stored(numbered.select(
        "tree", (F.col("place") - 1).alias("pos"), F.col("leaf").alias("node"), F.col("leaf").alias("alone"),
        "doc_id", "found"), "manifest"))
    partitions = number_rows(levels[-1].select("tree", F.col("alone").alias("node")), [F.asc("tree")], "place")
    top = stored(partitions.select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("pos"), "node", F.col("node").alias("alone"),
        F.col("tree").alias("partition")), "manifest")
    return Manifest(levels, _grow(top))


_SIBLINGS = "before array<string>, after array<string>"


def _descend(level: DataFrame, above: DataFrame, kept: tuple[str, ...]) -> DataFrame:
    """The proofs of the nodes of ``level``, given those of the stored level above it.

    ``above`` has one row per node there: tree, pos, ends (whether its tree has no other node
    on that level), top (columns that all nodes of a tree share) and its siblings."""
    types = dict(level.dtypes)
    shared = above.schema["top"].dataType.simpleString()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block, nodes, ends, top, before, after in zip(*(c.to_pylist() for c in batch.columns)):
                levels = _levels([n["node"] for n in nodes], ends)
                left, right = [], []
                for i in range(len(nodes)):
                    lefts, rights = [], []
                    for digests in levels[:-1]:
                        start = i - i % RUN
                        lefts.append("".join(digests[start:i]))
                        rights.append("".join(digests[i + 1:start + RUN]))
                        i //= RUN
                    left.append(lefts + before)
                    right.append(rights + after)
                n = len(nodes)
                columns = [[tree] * n, [v["pos"] for v in nodes], [v["node"] for v in nodes], [ends and n == 1] * n,
                           [top] * n, left, right, *([v[c] for v in nodes] for c in kept)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, arrow)], names)

    out = f"tree string, pos long, node string, ends boolean, top {shared}, {_SIBLINGS}" + "".join(
        f", {c} {types[c]}" for c in kept)
    schema = StructType.fromDDL(out)
    names, arrow = schema.names, [to_arrow_type(f.dataType) for f in schema]
    held = above.select(F.col("tree").alias("_tree"), F.col("pos").alias("_pos"), "ends", "top", "before", "after")
    blocks = _blocks(level, kept).join(held, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_pos")))
    return blocks.select("tree", "block", "nodes", "ends", "top", "before", "after").mapInArrow(spread, out)


def _proofs(levels: list[DataFrame], last: DataFrame, kept: tuple[str, ...]) -> DataFrame:
    """Proofs of the lowest of ``levels``, from the rows ``last`` for the highest one."""
    found = last
    for i in range(len(levels) - 2, -1, -1):
        found = _descend(levels[i], found, kept if i == 0 else ())
    return found


def extract_proofs(manifest: Manifest) -> DataFrame:
    """One row per document: doc_id, leaf, found, subroot (of its partition), root, and its
    siblings on the way from leaf to root, one entry a level: the digests ``before`` it in its
    run and those ``after`` it, joined.  No row if the manifest has none."""
    none = F.array().cast("array<string>")
    root = manifest.top[-1].select(
        "*", F.lit(True).alias("ends"), F.struct(F.col("alone").alias("root")).alias("top"),
        none.alias("before"), none.alias("after"))
    partitions = _proofs(manifest.top, root, ("partition",))
    own = partitions.select(
        F.col("partition").alias("tree"), F.lit(0).cast("long").alias("pos"), F.lit(True).alias("ends"),
        F.struct(F.col("node").alias("subroot"), "top.root").alias("top"), "before", "after")
    last = manifest.levels[-1]
    if len(manifest.levels) == 1:
        # Every partition has one document, which is its own last node.
        documents = last.join(own.drop("pos"), "tree")
    else:
        # Trees that ended further down have one node here all the same.
        documents = _proofs(manifest.levels, own, ("doc_id", "found"))
    return documents.select("doc_id", F.col("node").alias("leaf"), F.coalesce("found", "node").alias("found"), "top.subroot", "top.root", "before", "after")


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf digest leads to with the siblings of a proof."""
    steps = F.zip_with(before, after, lambda b, a: F.struct(b.alias("b"), a.alias("a")))
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s.b, node, s.a), 256))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tamper_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the corpus by language, and a check of every document against it after the
    capitals of every third one (by a checksum of its id) were lost."""
    documents = read_table(spark, data_dir, "documents")
    fields = {c: F.col(c) for c in FIELDS}
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = leaf_digest(fields)
    found = F.when(altered, leaf_digest(fields | {"text": lower_ascii(F.col("text"))}))
    leaves = documents.select(F.col("lang").alias("partition"), "doc_id", leaf.alias("leaf"), found.alias("found"))
    proofs = extract_proofs(build_manifest(leaves))
    siblings = F.array_join(F.flatten(F.zip_with("before", "after", lambda b, a: F.array(b, a))), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("found"), F.col("before"), F.col("after")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
