"""Exact duplicates found while documents stream in.

Every text is known by a digest.  A streaming aggregation keeps one entry per digest, on disk
and for ever: the copy to keep (its id, and where its content lies: file and row) and the number
of copies so far.  New files only touch the entries of their own texts, so a day's intake costs
the same however much came before, and a copy is found years later.

Equal digests are hits, not proof.  The texts behind them are read again and compared in full;
should two different texts share a digest, they are told apart by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from .storage import join_groups, read_table, small_side, stored

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _located(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """doc_id, digest, text and ``content`` (file and row) of documents read from files."""
    content = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return documents.select("doc_id", digest(F.col("text")).alias("digest"), content.alias("content"),
                            F.coalesce("text", F.lit("")).alias("text"))


def _copies() -> list[Column]:
    # Of copies, the one with the greatest doc_id stays; NULL is less than any.
    return [F.max(F.struct("doc_id", "content")).alias("keep"), F.count(F.lit(1)).alias("group_size")]


def update_registry(spark: SparkSession, files: str, schema, registry: str,
                    digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """Take in the document files under ``files`` that ``registry`` has not seen, and return the
    whole registry: digest, keep (doc_id and content) and group_size.

    A stopped run goes on where it ended: the registry's own checkpoint says which files are
    in, and a repeated batch writes its folder anew.
    """
    # A session of its own, so that the caller's settings stay as they are.
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    # A store per task need not reserve megabytes of disk before it has anything to keep.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    arriving = session.readStream.schema(schema).parquet(files)
    entries = _located(arriving, digest).groupBy("digest").agg(*_copies())
    changed = f"{registry}/entries"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changed}/batch={batch_id}")

    (entries.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{registry}/state")
     .trigger(availableNow=True).start().awaitTermination())
    latest = F.max_by(F.struct("keep", "group_size"), "batch").alias("latest")
    kept = spark.read.schema(f"{entries.schema.toDDL()}, batch long").parquet(changed)
    return kept.groupBy("digest").agg(latest).select("digest", "latest.*")


def mark_copies(documents: DataFrame, registry: DataFrame, digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """One row per row of ``documents``, which are read from files that ``registry`` has taken
    in: doc_id, keep_id (that of the copy that stays), group_size, kept and digest.

    Exactly one row of each group is kept, also among repeated rows and rows without a doc_id;
    such a row stays only if the group has no other.  NULL and empty texts are copies of each
    other.  Other columns are neither read nor returned.
    """
    groups = stored(registry, "copy-groups")
    texts = _located(documents, digest)
    rows = stored(texts.drop("text"), "text-digests")
    hits = small_side(groups.where("group_size > 1").select(F.xxhash64("digest").alias("_hit")))
    compared = texts.join(hits, F.xxhash64("digest") == F.col("_hit"), "left_semi").groupBy("digest").agg(
        F.min("text").alias("least"), F.max("text").alias("greatest"))
    # All texts of a digest are equal if the least is the greatest.
    mixed = stored(compared.where("least <> greatest").select("digest"), "mixed-digests")
    if mixed.isEmpty():
        marked = join_groups(rows, groups, "digest")
    else:
        own = texts.join(mixed, "digest", "left_semi")
        others = [t.join(mixed, "digest", "left_anti") for t in (rows, groups)]
        marked = join_groups(*others, "digest").unionByName(
            own.join(own.groupBy("digest", "text").agg(*_copies()), ["digest", "text"]).drop("text"))
    kept = F.col("content") == F.col("keep.content")
    return marked.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "digest")


def _files(spark: SparkSession, path: str) -> str:
    """``path`` as a source of a stream, which takes a folder or a pattern but not one file."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    is_file = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop).isFile()
    return f"{path[:-1]}[{path[-1]}]" if is_file else path


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    path = _files(spark, f"{data_dir.rstrip('/')}/documents.parquet")
    registry = update_registry(spark, path, documents.schema, new_work_dir(spark, "copy-registry"))
    return mark_copies(documents, registry).withColumnRenamed("digest", "text_sha256")
