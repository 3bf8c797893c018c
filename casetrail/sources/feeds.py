"""Reading the feed tables and other Parquet inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import CORRECTIONS_SCHEMA, COURT_SCHEMA, EXTRACT_SCHEMA, LANDING_SCHEMA, POLICE_SCHEMA

FEED_TABLES = {"police": "police_feed", "court": "court_feed", "corrections": "corrections_feed"}
TABLE_SCHEMAS = {
    "police_feed": POLICE_SCHEMA,
    "court_feed": COURT_SCHEMA,
    "corrections_feed": CORRECTIONS_SCHEMA,
    "landing_lines": LANDING_SCHEMA,
    "crime_extract": EXTRACT_SCHEMA,
}


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def finished_folders(spark: SparkSession, root: str, column: str, marked: bool = True) -> dict[str, str]:
    """Folders ``column=value`` under ``root`` by value: those that a finished write has marked as
    such, or all of them (partitions within one write have no mark of their own)."""
    if not exists(spark, root):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    found = {n.split("=", 1)[1]: f"{root}/{n}" for n in names if n.startswith(f"{column}=")}
    return {value: folder for value, folder in found.items() if not marked or exists(spark, f"{folder}/_SUCCESS")}


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a plain scan over at least ``min_partitions`` tasks (default: the cluster's
    parallelism).

    A small table stored as one file with one row group is read by a single task,
    which leaves every other core idle during the per-row cleansing.  Large inputs
    already arrive in many partitions and pass through unchanged, with no shuffle.  Only
    for scans: counting the partitions of a join would run its shuffles.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def feeds_version(spark: SparkSession, data_dir: str, *others: str) -> tuple:
    """What tells one state of the feeds (and ``others``) under ``data_dir`` from another: results kept for
    an application are found again only while no feed has been written anew."""
    jvm = spark.sparkContext._jvm
    state: list = [spark.sparkContext.applicationId, data_dir.rstrip("/")]
    for table in (*FEED_TABLES.values(), *others):
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        state.append(fs.getFileStatus(p).getModificationTime() if fs.exists(p) else None)
    return tuple(state)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema=None, required: bool = True) -> DataFrame | None:
    """Scan a Parquet table with its declared schema.

    A missing required table fails; a missing optional one gives an empty, typed
    frame when a schema is known (else None).  Only a missing path counts as
    missing: any other read error propagates.
    """
    if not exists(spark, path):
        if required:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema) if schema is not None else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return spread(reader.parquet(path))


def load_table(spark: SparkSession, data_dir: str, name: str, required: bool = True) -> DataFrame | None:
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS.get(name), required)


def load_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three raw feeds under ``data_dir``; corrections are optional."""
    return {
        "police": load_table(spark, data_dir, "police_feed"),
        "court": load_table(spark, data_dir, "court_feed"),
        "corrections": load_table(spark, data_dir, "corrections_feed", required=False),
    }


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A headed CSV; types are inferred only when no schema is given."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
