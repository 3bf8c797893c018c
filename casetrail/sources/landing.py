"""Landing lines: raw JSONL text from one-off landing batches.

A line is *blank* when it is empty or only white space (a lone byte-order mark
included) and is skipped.  A line is *valid* when it is exactly one JSON object;
arrays, scalars, ``null`` and broken text are *invalid* and counted.  Valid lines
become keyed messages (topic = feed, key = business ID) or are decoded with the
feed's schema, where a field of the wrong JSON type becomes NULL and the row is
kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..schemas import FEED_KEYS, FEED_SCHEMAS
from .feeds import finished_folders

MESSAGE_SCHEMA = "line_id long, key string, value string, topic string, batch_id string"
BLANK_LINE = r"^[\s\x{FEFF}]*\z"


def line_kind(line: Column) -> Column:
    """``blank``, ``object`` or ``invalid``."""
    # JSON functions stop at the end of the first value.  As the only element of an array
    # and as the only field of an object, a line with anything after it does not parse.
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    inside = F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit("}"))).isNotNull()
    is_object = F.json_object_keys(line).isNotNull() & alone & inside
    return (
        F.when(line.isNull() | line.rlike(BLANK_LINE), F.lit("blank"))
        .when(F.coalesce(is_object, F.lit(False)), F.lit("object"))
        .otherwise(F.lit("invalid"))
    )


def _string_leaves(schema: StructType, prefix: str = ""):
    for f in schema.fields:
        path = f"{prefix}.{f.name}" if prefix else f.name
        if isinstance(f.dataType, StructType):
            yield from _string_leaves(f.dataType, path)
        elif isinstance(f.dataType, StringType):
            yield path


def _rebuild(schema: StructType, parsed: Column, variant: Column, prefix: str = "") -> list[Column]:
    """Struct fields of ``parsed`` with text fields kept only when the JSON value
    was a string (from_json would otherwise render a number as text)."""
    cols = []
    for f in schema.fields:
        path = f"{prefix}.{f.name}" if prefix else f.name
        value = parsed.getField(f.name)
        if isinstance(f.dataType, StructType):
            inner = _rebuild(f.dataType, value, variant, path)
            value = F.when(value.isNotNull(), F.struct(*inner))
        elif isinstance(f.dataType, StringType):
            kind = F.schema_of_variant(F.try_variant_get(variant, f"$.{path}", "variant"))
            value = F.when(kind == "STRING", value)
        cols.append(value.alias(f.name))
    return cols


def decode_messages(lines: DataFrame, feed: str, line_col: str = "line", keep=()) -> DataFrame:
    """Decode the JSON-object lines of one feed with its fixed schema.

    Lines that are not JSON objects are dropped (count them with ``line_kind``).
    ``keep`` names input columns carried along (such as ``line_id``).
    """
    schema = FEED_SCHEMAS[feed]
    objs = lines.filter(line_kind(F.col(line_col)) == "object")
    # The texts "NaN" and "Infinity" are texts, not numbers.
    parsed = F.from_json(F.col(line_col), schema, {"allowNonNumericNumbers": "false"})
    variant = F.try_parse_json(F.col(line_col))
    decoded = objs.select(*keep, F.struct(*_rebuild(schema, parsed, variant)).alias("_m"))
    return decoded.select(*keep, "_m.*")


def to_messages(lines: DataFrame, keep=()) -> DataFrame:
    """Keyed feed messages, one per valid line: topic is the feed, key the
    business ID as text (NULL when missing), value the unchanged line.  ``keep`` names
    further columns to carry along."""
    key = F.coalesce(
        *[F.when(F.col("feed") == feed, F.get_json_object(F.col("line"), f"$.{k}")) for feed, k in FEED_KEYS.items()]
    )
    valid = lines.filter(line_kind(F.col("line")) == "object")
    return valid.select("line_id", F.col("feed").alias("topic"), key.alias("key"), F.col("line").alias("value"), *keep)


def line_counts(lines: DataFrame) -> DataFrame:
    """Per landing batch and feed: valid, blank and invalid line counts."""
    kind = line_kind(F.col("line"))
    return lines.groupBy("batch_id", "feed").agg(
        F.count_if(kind == "object").alias("valid"), F.count_if(kind == "blank").alias("blank"),
        F.count_if(kind == "invalid").alias("invalid"),
    )


def publish_landing(spark: SparkSession, lines: DataFrame, target: str, ledger: str, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """Publish the landing batches that ``ledger`` does not know as finished, in their order, as
    keyed messages.

    A batch is entered in the ledger, with its line counts, once its messages are out.  A run
    that stops goes on with the batch it was at.  Messages are files under ``target`` by topic
    and batch, where a repeated batch replaces its own; or, if ``fmt`` names a message bus such as
    ``kafka`` (with its options), messages of that one batch may be sent twice.
    """
    done = finished_folders(spark, ledger, "batch_id")
    # One row per landing batch, however many lines it has.
    batches = [r.batch_id for r in lines.select("batch_id").distinct().orderBy("batch_id").collect()]
    files = fmt in ("parquet", "json")
    for batch_id in (b for b in batches if b not in done):
        batch = lines.where(F.col("batch_id") == batch_id)
        messages = to_messages(batch, ["batch_id"])
        if files:
            (messages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("topic", "batch_id").format(fmt).save(target))
        else:
            messages.selectExpr("topic", "key", "value").write.format(fmt).options(**(options or {})).save()
        line_counts(batch).drop("batch_id").write.mode("overwrite").parquet(f"{ledger}/batch_id={batch_id}")
    return spark.read.schema(MESSAGE_SCHEMA).format(fmt).load(target) if files else to_messages(lines, ["batch_id"])
