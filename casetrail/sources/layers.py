"""The bronze, silver and gold layers on storage.

Each batch is written into its own ``batch_id=N`` folder, inside which rows are partitioned by
date (``ingestion_date`` for bronze, ``event_date`` for silver and gold).  Writing a batch
replaces only its own folder, so a replayed batch rewrites its rows and never adds a second
copy, and no other batch is touched.

A folder counts once its write has finished.  Merging writes the rows of many finished batches
to one new folder and then a *version*: a small table that names the new folder and the batches
it stands for.  Readers follow the newest finished version, so they see either the old folders
or the new one.  Superseded folders stay on storage, for readers that are still busy with them;
removing them later is left to the storage's retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_timestamp
from .feeds import finished_folders

BATCH_COLUMN = "batch_id"
# Rows of a date that a merged file holds.
FILE_ROWS = 100_000
# A version: the folder with merged rows (NULL if none were left) and the batches it stands for.
VERSION_SCHEMA = "merged string, batch string"


def batch_path(root: str, batch_id) -> str:
    return f"{root}/{BATCH_COLUMN}={batch_id}"


def _write_batch(df: DataFrame, root: str, batch_id, partition_col: str, spread: str | None = None) -> None:
    """Replace the batch's folder with ``df`` partitioned by ``partition_col``.

    Rows are range-partitioned on the date (then ``spread``, a high-cardinality
    column) so each task writes a contiguous run of date folders: about one file
    per folder, while a very large date still spreads over several tasks.
    """
    order = [partition_col] + ([spread] if spread else [])
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *order).write.mode("overwrite").partitionBy(partition_col).parquet(batch_path(root, batch_id))


def ingestion_date(raw_ingested: str = "_ingested_at"):
    """UTC calendar date of the ingestion instant (offsets honoured); NULL when
    missing or unparseable."""
    return F.to_date(parse_timestamp(F.col(raw_ingested)))


def write_bronze(raw: DataFrame, path: str, batch_id) -> None:
    """Store decoded rows as they arrived (nested, uncleaned), partitioned by the
    UTC ingestion date within the batch."""
    _write_batch(raw.withColumn("ingestion_date", ingestion_date()), path, batch_id, "ingestion_date", "_ingested_at")


def write_curated(accepted: DataFrame, silver: str, gold: str, batch_id, key: str, gold_columns: list[str]) -> None:
    """Write accepted rows to silver (with rule columns) and to gold (without), partitioned by
    event date within the batch."""
    out = accepted.persist()
    try:
        _write_batch(out, silver, batch_id, "event_date", key)
        _write_batch(out.select(*gold_columns), gold, batch_id, "event_date", key)
    finally:
        out.unpersist()


def live_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folders that hold the layer ``path`` now, by batch ID."""
    folders = finished_folders(spark, path, BATCH_COLUMN)
    versions = finished_folders(spark, f"{path}/_versions", "version")
    if not versions:
        return {b: f for b, f in folders.items() if not b.startswith("merged-")}
    newest = spark.read.schema(VERSION_SCHEMA).parquet(versions[max(versions, key=int)]).collect()
    gone, merged = {r.batch for r in newest}, newest[0].merged
    return {b: f for b, f in folders.items() if b == merged or not (b in gone or b.startswith("merged-"))}


def read_folders(spark: SparkSession, path: str, folders) -> DataFrame:
    """The rows of some batch folders of a layer, with their date column."""
    return spark.read.option("basePath", path).parquet(*folders)


def read_layer(spark: SparkSession, path: str) -> DataFrame | None:
    """A layer folder as a DataFrame, or None when nothing was written yet."""
    folders = live_folders(spark, path)
    return read_folders(spark, path, folders.values()) if folders else None


def replace_batches(rows: DataFrame, path: str, batches, partition_col: str, files: DataFrame) -> str | None:
    """Write ``rows`` to one new folder that stands for ``batches`` of the layer from now on.

    ``files`` has the data files of every date so far.  A date gets one file per ``FILE_ROWS``
    rows and never more than it had; dates are dealt to tasks by file, so a large one is spread.
    Returns the new folder, or None if there are no rows.
    """
    spark = rows.sparkSession
    merged = f"merged-{uuid.uuid4().hex}"
    data = [c for c in rows.columns if c not in (partition_col, BATCH_COLUMN)]
    date = F.col(partition_col)
    sizes = rows.groupBy(date.alias("_date")).agg(F.count(F.lit(1)).alias("_n")).join(
        files.select(F.col("partition_date").alias("_is"), "files"), F.col("_date").eqNullSafe(F.col("_is")))
    parts = F.least("files", F.ceil(F.col("_n") / FILE_ROWS)).alias("_files")
    dealt = rows.join(F.broadcast(sizes.select("_date", parts)), date.eqNullSafe(F.col("_date")))  # one row per date
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (dealt.withColumn("_file", F.pmod(F.xxhash64(*data), "_files"))
     .repartition(tasks, partition_col, "_file").select(*data, partition_col)
     .write.partitionBy(partition_col).parquet(batch_path(path, merged)))
    if not finished_folders(spark, batch_path(path, merged), partition_col, marked=False):
        merged = None
    versions = finished_folders(spark, f"{path}/_versions", "version")
    number = max(map(int, versions), default=0) + 1
    # The first row names the new folder even where it stands for no batch.
    covered = spark.createDataFrame([(merged, b) for b in (None, *batches)], VERSION_SCHEMA)
    # Batches that earlier merges stood for are covered too, as their folders are still there.
    if versions:
        old = spark.read.schema(VERSION_SCHEMA).parquet(versions[max(versions, key=int)])
        covered = covered.union(old.select(F.lit(merged), "batch"))
    covered.coalesce(1).write.parquet(f"{path}/_versions/version={number}")
    return merged and batch_path(path, merged)
