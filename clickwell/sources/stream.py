"""The click stream: message-broker records whose value is one click line.

``read_click_stream`` subscribes to a Kafka topic; ``read_message_table_stream``
replays a stored message table (the same columns as Kafka records) as a file
stream, which is how the jobs are exercised without a broker. Both give a
streaming DataFrame with ``topic, partition, offset, timestamp,
timestamp_type, key, value``; the parsing below works on either, and on a
batch DataFrame of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.functions.text import field_count, java_trim
from clickwell.schema import CLICK_FIELDS, CLICK_WIDTH
from clickwell.sources.clicks import click_field_columns

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_click_stream(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic of click lines.

    Offsets are tracked by the query's checkpoint, not by a consumer group,
    so a restart resumes where the last committed micro-batch ended. Needs
    the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    # The Kafka source names the column timestampType.
    return reader.load().withColumnRenamed("timestampType", "timestamp_type").select(*MESSAGE_COLUMNS)


def read_message_table_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay a Parquet message table (Kafka record columns) as a file stream.

    ``path`` may be a single Parquet file or a folder of them; new files
    dropped into a folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The file stream source wants a folder or a glob; a one-name glob covers a single file too.
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.parquet(f"{parent}/{{{name}}}").select(*MESSAGE_COLUMNS)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``line`` (the value as UTF-8 text) and ``fields`` (its tab-separated field count)."""
    line = F.col("value").cast("string")
    return messages.withColumn("line", line).withColumn(
        "fields", F.when(F.col("line").isNotNull(), field_count("line"))
    )


def parse_click_stream(
    messages: DataFrame,
    on_malformed: str = "fail",
    keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
) -> DataFrame:
    """Stream records -> the 178 click fields, trimmed as the stream has always done.

    Every field but the last is trimmed of characters up to U+0020; the last
    field is kept as is. A null value or a value with fewer than 178 fields
    fails the query, or is left out with ``on_malformed="drop"``.
    """
    decoded = decode_messages(messages)
    ok = F.col("line").isNotNull() & (F.col("fields") >= CLICK_WIDTH)
    if on_malformed == "drop":
        decoded = decoded.where(ok)
    elif on_malformed == "fail":
        message = F.concat(
            F.lit("malformed click record at partition "),
            F.coalesce(F.col("partition").cast("string"), F.lit("?")), F.lit(" offset "),
            F.coalesce(F.col("offset").cast("string"), F.lit("?")),
        )
        decoded = decoded.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
    else:
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    last = CLICK_WIDTH - 1
    fields = [
        (column if i == last else java_trim(column)).alias(name)
        for i, (name, column) in enumerate(zip(CLICK_FIELDS, click_field_columns("line")))
    ]
    return decoded.select(*fields, *keep)


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Records with a null value or fewer than 178 fields, with the reason."""
    decoded = decode_messages(messages)
    return decoded.where(
        F.col("line").isNull() | (F.col("fields") < CLICK_WIDTH)
    ).select(
        "partition", "offset", F.col("line").alias("value"), "fields",
        F.when(F.col("line").isNull(), F.lit("null value"))
        .otherwise(F.lit("too few fields")).alias("reason"),
    )
