"""Streaming ingestion: equal to the batch result, across restarts, replays and
children that arrive before their parents."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from casetrail.plans import feeds as FD
from casetrail.sources.feeds import load_feeds
from casetrail.sources.layers import read_layer, write_bronze
from casetrail.streaming.jobs import accepted_from_layers, ingest

FEEDS = ("police", "court", "corrections")


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    """A quarter of the crimes with their cases, and all prison records, most of which lack a case."""
    feeds = load_feeds(spark, sf001)
    return feeds | {"police": some(feeds["police"], "crime_id", 0, 4), "court": some(feeds["court"], "linked_crime_id", 0, 4)}


@pytest.fixture(scope="module")
def batch_truth(feeds):
    return dict(zip(FEEDS, FD.accepted(feeds["police"], feeds["court"], feeds["corrections"])))


class Lake:
    """Three feed folders and the layers that a live stream fills from them."""

    def __init__(self, spark, feeds):
        self.root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.spark, self.n, self.layers = spark, 0, f"{self.root}/layers"
        self.arrive({f: df.limit(0) for f, df in feeds.items()}, run=False)

    def arrive(self, rows, run=True):
        """New files of some feeds, taken in by a stream that starts anew from its checkpoint."""
        self.n += 1
        for feed, df in rows.items():
            df.coalesce(1).write.parquet(f"{self.root}/src/{feed}/f{self.n}")
        if run:
            self.run()

    def run(self):
        ingest(self.spark, {f: f"{self.root}/src/{f}/*" for f in FEEDS}, self.layers, f"{self.root}/checkpoint", partitions=2)

    def accepted(self):
        return accepted_from_layers(self.spark, self.layers)


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*a.columns)).isEmpty()


def some(df, column, part, parts=2):
    return df.where(F.pmod(F.xxhash64(F.coalesce(column, F.lit(""))), F.lit(parts)) == part)


def family(feeds, batch_truth):
    """The messages of one accepted record, its case and its crime."""
    record = batch_truth["corrections"].orderBy("record_id").first()
    case = feeds["court"].where(F.col("case_id") == record["linked_case_id"])
    crime = feeds["police"].where(F.col("crime_id") == case.first()["linked_crime_id"])
    return crime, case, feeds["corrections"].where(F.upper(F.trim("record_id")) == record["record_id"])


def test_a_released_row_is_stored_once(spark, feeds, batch_truth):
    crime, case, _ = family(feeds, batch_truth)
    lake = Lake(spark, feeds)
    lake.arrive({"court": case})
    for _ in range(3):  # the crime is sent again and again
        lake.arrive({"police": crime})
    assert read_layer(spark, f"{lake.layers}/gold/court").count() == 1


def test_stopped_publishing_goes_on_in_order(spark, sf001, monkeypatch):
    from casetrail.sources import landing
    from casetrail.sources.feeds import finished_folders, load_table

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = load_table(spark, sf001, "landing_lines")
    lines = lines.unionByName(lines.withColumn("batch_id", F.lit("batch_20991231_0000_z")).withColumn("line_id", -F.col("line_id") - 1))
    batches = sorted(r[0] for r in lines.select("batch_id").distinct().collect())
    count, calls = landing.line_counts, []

    def stop_at_second(batch):  # the messages of the second batch are out, but not its entry
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return count(batch)

    monkeypatch.setattr(landing, "line_counts", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        landing.publish_landing(spark, lines, f"{root}/messages", f"{root}/ledger")
    assert list(finished_folders(spark, f"{root}/ledger", "batch_id")) == batches[:1]
    out = landing.publish_landing(spark, lines, f"{root}/messages", f"{root}/ledger")
    same(out, landing.to_messages(lines, ["batch_id"]))


def test_landing_stream_publishes_each_line_once(spark, sf001):
    from casetrail.sources.feeds import load_table
    from casetrail.sources.landing import to_messages
    from casetrail.streaming.jobs import publish_stream, read_landing

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = load_table(spark, sf001, "landing_lines")
    batches = sorted(r[0] for r in lines.select("batch_id").distinct().collect())
    half = batches[: len(batches) // 2]
    first = lines.filter(F.col("batch_id").isin(half))
    rest = lines.filter(~F.col("batch_id").isin(half))
    # Landing files: one folder per batch and feed, lines in their original order.
    for part, sub in ((first, "a"), (rest, "b")):
        (part.orderBy("line_id").coalesce(1).select("line", "batch_id", "feed").write
         .partitionBy("batch_id", "feed").mode("append").text(f"{root}/landing"))
        q = publish_stream(read_landing(spark, f"{root}/landing"), f"{root}/topics", f"{root}/ckpt")
        q.awaitTermination()
    published = spark.read.parquet(f"{root}/topics")
    expected = to_messages(lines).select("topic", "key", "value")
    assert published.count() == expected.count()
    assert published.select("topic", "key", "value").exceptAll(expected).isEmpty()


def test_json_feed_stream_equals_batch(spark, feeds, batch_truth):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # JSON-lines landing files for the police feed, read as a stream with the declared schema.
    feeds["police"].write.json(f"{root}/src/police")
    ingest(spark, {"police": f"{root}/src/police"}, f"{root}/layers", f"{root}/checkpoint", fmt="json")
    same(accepted_from_layers(spark, f"{root}/layers")["police"], batch_truth["police"])


def test_large_batches_are_stored_by_more_tasks_than_the_state_has_parts(spark, feeds, batch_truth, monkeypatch):
    from casetrail.streaming import jobs

    tasks = []

    def write(rows, path, batch_id):
        tasks.append(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        write_bronze(rows, path, batch_id)

    monkeypatch.setattr(jobs, "write_bronze", write)
    monkeypatch.setattr(jobs, "TASK_ROWS", 20)
    lake = Lake(spark, feeds)
    lake.arrive({"police": some(feeds["police"], "crime_id", 0)})
    lake.arrive({"police": some(feeds["police"], "crime_id", 1)})  # the state still has two parts
    assert min(tasks) > 2
    same(lake.accepted()["police"], batch_truth["police"])
