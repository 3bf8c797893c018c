"""Structured Streaming ingestion of the three feeds.

One streaming query takes all feeds at once.  Every message goes to bronze as it arrived.  Rows
that pass the rules go to silver and gold as soon as their parent is accepted, in whatever order
parents and children come.  What waits, waits in the query's keyed state, so the hundredth day's
batches cost what the first day's did.  The checkpoint holds the offsets and the state: a restart
goes on after the last finished batch, and a replayed batch rewrites its own folders.

A child's link can change between copies.  The layers therefore keep the latest copy per
key and link, and readers check the parents before they take the latest copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import union_all
from ..operators.joins import keep_with_parent
from ..operators.quality import keep_valid, latest_per_key
from ..plans import feeds as FD
from ..schemas import FEED_KEYS, FEED_SCHEMAS
from ..session import configure_session
from ..sources.layers import read_layer, write_bronze, write_curated

PARENT_KEYS = {"court": FD.COURT_PARENT, "corrections": FD.CORRECTIONS_PARENT}
PARENT_FEED = {"court": "police", "corrections": "court"}
# Rows of a batch that one task sorts and writes.
TASK_ROWS = 250_000


def read_feed(spark: SparkSession, source: str, feed: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A feed as a streaming DataFrame with its declared schema.

    ``fmt`` selects the source: ``parquet`` or ``json`` files (one folder or glob
    per feed), or a message bus such as ``kafka`` (then ``options`` carry the
    subscription and the JSON value is decoded with the feed's schema, dropping
    messages that are not JSON objects).
    """
    if fmt == "kafka":
        # A new subscription begins with the oldest message, and goes on if old ones expire.
        options = {"startingOffsets": "earliest", "failOnDataLoss": "false"} | (options or {})
    reader = spark.readStream.options(**(options or {}))
    if fmt in ("parquet", "json"):
        if _is_file(spark, source):
            # A single file is given as a one-file glob: the file source would
            # otherwise take the file itself as the base of partition discovery.
            source = f"{source[:-1]}[{source[-1]}]"
        return reader.schema(FEED_SCHEMAS[feed]).format(fmt).load(source)
    from ..sources.landing import decode_messages

    raw = reader.format(fmt).load()
    return decode_messages(raw.select(F.col("value").cast("string").alias("line")), feed)


def read_bus(spark: SparkSession, source: str, fmt: str = "kafka", options: dict | None = None) -> dict[str, DataFrame]:
    """The feeds as streams of one subscription to the topics police, court and corrections.

    ``source`` is the bus's address, or for ``parquet`` a folder of published messages.  The
    subscription begins with the oldest message that is left, and goes on if messages have
    expired before they were read.
    """
    from ..sources.landing import MESSAGE_SCHEMA, decode_messages

    if fmt == "kafka":
        given = {"kafka.bootstrap.servers": source, "subscribe": ",".join(FD.COLUMNS),
                 "startingOffsets": "earliest", "failOnDataLoss": "false"}
        messages = spark.readStream.format(fmt).options(**given | (options or {})).load()
    else:
        given = {"ignoreMissingFiles": "true"} | (options or {})
        messages = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt).options(**given).load(source)
    lines = messages.select("topic", F.col("value").cast("string").alias("line"))
    return {feed: decode_messages(lines.where(F.col("topic") == feed), feed) for feed in FD.COLUMNS}


def read_landing(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    """New landing lines as a stream: every text file under ``root`` laid out as
    ``batch_id=<batch>/feed=<feed>/*``, each picked up once (the checkpoint records
    which files were read).  Blank lines are skipped; the rest keep their batch,
    feed and source file so they can be published as keyed messages.
    """
    from ..sources.landing import BLANK_LINE

    lines = spark.readStream.format("text").load(root)
    lines = lines.select(
        F.col("value").alias("line"), "batch_id", "feed", F.col("_metadata.file_path").alias("file_name")
    ).filter(~F.col("line").rlike(BLANK_LINE))
    return lines.filter(F.col("feed") == feed) if feed else lines


def publish_stream(lines: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Publish streamed landing lines as keyed messages (topic, key, value) under
    ``target``, partitioned by topic; invalid lines are left out.  Each file is
    read once per checkpoint, so a restart neither loses nor repeats lines."""
    from ..sources.landing import line_kind

    key = F.coalesce(*[F.when(F.col("feed") == f, F.get_json_object(F.col("line"), f"$.{k}")) for f, k in FEED_KEYS.items()])
    msgs = lines.filter(line_kind(F.col("line")) == "object").select(
        F.col("feed").alias("topic"), key.alias("key"), F.col("line").alias("value"), "batch_id", "file_name"
    )
    writer = msgs.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return writer.partitionBy("topic").trigger(**(trigger or {"availableNow": True})).start()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A session for stateful streams: their state lies on disk, in ``partitions`` parts
    (default: the cluster's parallelism).  A stream keeps that number for ever."""
    session = spark.newSession()
    configure_session(session)
    store = "spark.sql.streaming.stateStore"
    session.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    session.conf.set(f"{store}.rocksdb.changelogCheckpointing.enabled", "true")
    session.conf.set(f"{store}.rocksdb.boundedMemoryUsage", "true")
    session.conf.set(f"{store}.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(partitions or spark.sparkContext.defaultParallelism))
    return session


def link_feeds(streams: dict[str, DataFrame]) -> DataFrame:
    """Every message of the feeds, and every valid row as soon as its parent is there.

    The result has one struct column per layer and feed, such as ``bronze_police`` and
    ``silver_court``, of which each row fills one.  A child row and its parent's key meet in a
    streaming join whose state keeps both sides: whichever comes first waits, under the
    parent's ID, at no cost to the batches in between.  A parent's key is let in once, so
    repeated parents do not repeat their children.
    """
    accepted: dict[str, DataFrame] = {}
    rows = []
    for feed, stream in streams.items():
        rows.append(stream.select(F.struct(*stream.columns).alias(f"bronze_{feed}")))
        valid = keep_valid(FD.CLEANSERS[feed](stream)).select(*FD.COLUMNS[feed], *FD.RULES[feed], "blocking_issue_count")
        if feed in PARENT_KEYS:
            on = PARENT_KEYS[feed]
            parents = accepted[PARENT_FEED[feed]].select(*[F.col(p).alias(f"_{c}") for c, p in on.items()])
            met = [F.col(c) == F.col(f"_{c}") for c in on]
            valid = valid.join(parents.dropDuplicates(), met).select(*valid.columns)
        accepted[feed] = valid
        rows.append(valid.select(F.struct(*valid.columns).alias(f"silver_{feed}")))
    return union_all(rows)


def store_batch(batch: DataFrame, batch_id: int, layers: str) -> None:
    """Write one batch of linked rows to the layers under ``layers``.

    A child's link can change between copies, so the latest copy per key *and link* is kept.

    The stream's state keeps its number of parts for ever.  Storing takes more tasks than that if the
    batch is a large backlog, so that no task has to sort more rows than it can hold in memory."""
    conf, setting = batch.sparkSession.conf, "spark.sql.shuffle.partitions"
    parts = conf.get(setting)
    batch = batch.persist()
    try:
        counts = batch.agg(*[F.count(c).alias(c) for c in batch.columns]).first()
        conf.set(setting, str(max(int(parts), max(counts) // TASK_ROWS + 1)))
        for column in (c for c in batch.columns if counts[c]):
            layer, feed = column.split("_", 1)
            rows = batch.where(F.col(column).isNotNull()).select(f"{column}.*")
            if layer == "bronze":
                write_bronze(rows, f"{layers}/bronze/{feed}", batch_id)
            else:
                key = FD.FEED_KEYS_BY_NAME[feed]
                write_curated(latest_per_key(rows, key, within=list(PARENT_KEYS.get(feed, ()))),
                              f"{layers}/silver/{feed}", f"{layers}/gold/{feed}", batch_id, key, FD.COLUMNS[feed])
    finally:
        conf.set(setting, parts)
        batch.unpersist()


def run_feeds(streams: dict[str, DataFrame], layers: str, checkpoint: str, trigger: dict | None = None):
    """Start the streaming query that takes the feeds (parents first in ``streams``) into the
    layers.

    ``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"processingTime":
    "10 seconds"}`` for continuous feeds, ``{"availableNow": True}`` (default) to
    process what has arrived and stop.
    """
    writer = link_feeds(streams).writeStream.option("checkpointLocation", checkpoint).queryName("ingest_feeds")
    writer = writer.foreachBatch(lambda batch, batch_id: store_batch(batch, batch_id, layers))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingest(spark: SparkSession, sources: dict[str, str], layers: str, checkpoint: str, fmt: str = "parquet",
           trigger: dict | None = None, options: dict[str, dict] | None = None, partitions: int | None = None) -> None:
    """Run the feeds of ``sources`` (by name) until what has arrived is in.

    ``options`` holds the source options of each feed, such as ``maxFilesPerTrigger`` to
    bound a backlog's batches, or a message bus's servers and topic.  ``partitions`` is the
    number of parts that the waiting rows are kept in.
    """
    session = stream_session(spark, partitions)
    streams = {f: read_feed(session, sources[f], f, fmt, (options or {}).get(f)) for f in FD.COLUMNS if f in sources}
    run_feeds(streams, layers, checkpoint, trigger).awaitTermination()


def accepted_copies(rows: dict[str, DataFrame | None]) -> dict[str, DataFrame | None]:
    """The final copies among the stored ones of each feed: those whose parent is among the final
    parents, and of these the latest copy of each key."""
    out: dict[str, DataFrame | None] = {}
    for feed in FD.COLUMNS:
        found = rows.get(feed)
        if found is not None:
            parent = out.get(PARENT_FEED.get(feed, ""))
            if parent is not None:
                found = keep_with_parent(found, parent, PARENT_KEYS[feed])
            found = latest_per_key(found, FD.FEED_KEYS_BY_NAME[feed])
        out[feed] = found
    return out


def stored_copies(spark: SparkSession, layers: str, layer: str = "gold") -> dict[str, DataFrame | None]:
    """All stored copies of accepted rows by feed, those set aside by a merge included."""
    out: dict[str, DataFrame | None] = {}
    for feed, columns in FD.COLUMNS.items():
        if layer == "silver":
            columns = [*columns, *FD.RULES[feed], "blocking_issue_count"]
        parts = [read_layer(spark, f"{layers}/{name}/{feed}") for name in (layer, "reserve")]
        parts = [p.select(*columns) for p in parts if p is not None]
        out[feed] = parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0] if parts else None
    return out


def accepted_from_layers(spark: SparkSession, layers: str) -> dict[str, DataFrame | None]:
    """Final accepted crimes, cases and records."""
    return accepted_copies(stored_copies(spark, layers))
