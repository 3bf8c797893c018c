"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# The pipeline's clock is UTC: crime times carry no offset and are read as UTC,
# and ingestion dates are UTC calendar dates.
PIPELINE_TIME_ZONE = "UTC"


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC clock, adaptive execution and compiled code."""
    spark.conf.set("spark.sql.session.timeZone", PIPELINE_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Java never compiles a method above this size.  The cleansing of a feed made one such method, which
    # was interpreted for every message; above the limit Spark splits the work into smaller methods.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    # Stored tables are mostly hexadecimal IDs, which the default codec leaves at full length.
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    # A message may repeat a field; the last value counts, as in any JSON reader.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage, so it is read from the session; when
    it is unset, a folder under ``spark.sql.warehouse.dir`` is used instead.  The SparkContext checkpoint directory is aligned with it
    so that ``DataFrame.checkpoint()`` writes to the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        # Unset: fall back to a folder under the SQL warehouse, which a cluster
        # keeps on shared storage (never a machine-local temporary folder).
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_casetrail_work"
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
