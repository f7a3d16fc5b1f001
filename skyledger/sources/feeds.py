"""Message and snapshot sources: Kafka topics, Parquet directories and raw landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.skew import get_task_count
from skyledger.schemas import INPUT_TABLES, REPORT_COLUMNS
from skyledger.sources.tables import stream_parquet

_MAX_TOPIC_PARTITIONS = 2**16
_BATCH_MESSAGES_PER_TASK = 2_000_000


def stream_kafka(
    spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Stream messages from a Kafka topic. ``starting_offsets`` only applies when there is no checkpoint to resume."""
    options = build_kafka_options(
        brokers, topic, starting_offsets, get_task_count(spark)
    )
    return messages_from_kafka(
        spark.readStream.format("kafka").options(**options).load()
    )


def build_kafka_options(
    brokers: str, topic: str, starting_offsets: str, tasks: int
) -> dict[str, str | int]:
    """Build Kafka source options that cap the batch size when catching up on a backlog.

    Topics have few partitions, so their offset ranges are split across ``tasks`` for parallelism.
    """
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "minPartitions": tasks,
        "maxOffsetsPerTrigger": _BATCH_MESSAGES_PER_TASK * tasks,
    }


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. IDs derive from partition and offset, so they are stable on replay."""
    return records.select(
        (F.col("offset") * _MAX_TOPIC_PARTITIONS + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("published_at"),
        "value",
    )


def stream_landed_messages(spark: SparkSession, path: str) -> DataFrame:
    """Stream Parquet records with a ``value`` as messages. Missing IDs default to a hash of file path and row index."""
    fallback_id = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    messages = stream_parquet(spark, path, INPUT_TABLES["report_messages"])
    return messages.withColumn("message_id", F.coalesce("message_id", fallback_id))


def read_snapshot_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read saved live feed responses, one per file, as snapshots timestamped by file modification time."""
    files = (spark.readStream if streaming else spark.read).text(path, wholetext=True)
    return files.select(
        F.xxhash64("_metadata.file_path").alias("snapshot_id"),
        F.col("_metadata.file_modification_time").alias("observed_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV history files as (``file_name``, ``line``) rows, without headers. Large files are split across tasks."""
    lines = spark.read.text(path, recursiveFileLookup=True, pathGlobFilter="*.csv")
    is_header = F.col("value") == ",".join(REPORT_COLUMNS)
    return lines.filter(~is_header).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )
