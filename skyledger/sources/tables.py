"""Readers for input tables, each stored as a ``<table>.parquet`` file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import filesystem
from skyledger.operators.skew import get_task_count
from skyledger.schemas import INPUT_TABLES

_BATCH_BYTES_PER_TASK = 256 * 2**20

# Spark's minimum scan split is a few megabytes, but these columns hold compressed documents that
# are CPU-intensive to parse, so a much smaller split is enough to keep a core busy.
_DOCUMENT_COLUMNS = {"value", "body", "content"}
_LEAST_SCAN_BYTES = 2 * 2**20
_LEAST_PARSE_BYTES = 256 * 2**10


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def sql_relation(data_dir: str, name: str) -> str:
    """Return the table reference to use in a Spark SQL FROM clause."""
    return f"parquet.`{table_path(data_dir, name).replace('`', '``')}`"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, excluding any added by partition discovery."""
    path = table_path(data_dir, name)
    schema = INPUT_TABLES[name]
    # Disable dictionary filtering: checking a coordinate range against every dictionary entry is
    # many times slower than reading the rows. Row groups are still pruned by their statistics.
    reader = spark.read.schema(schema).option(
        "parquet.filter.dictionary.enabled", False
    )
    return _repartition_for_parsing(reader.parquet(path).select(*schema.names), path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, in_order: bool = False
) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, name), INPUT_TABLES[name], in_order
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, in_order: bool = False
) -> DataFrame:
    """Stream a single Parquet file or a landing directory of Parquet files.

    A backlog is read in micro-batches sized to the cluster. Files are unordered, however, so jobs
    that need ordered input set ``in_order`` to receive all available files in one batch, which
    they then sort.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if not in_order:
        reader = reader.option(
            "maxBytesPerTrigger", _BATCH_BYTES_PER_TASK * get_task_count(spark)
        )
    if filesystem.is_file(spark, path):
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        parent_dir, _, file_name = filesystem.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return _repartition_for_parsing(reader.parquet(path), path)


def _repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition documents for parsing if the scan would leave cores idle. Large inputs are not shuffled."""
    if _DOCUMENT_COLUMNS.isdisjoint(df.columns):
        return df
    size_bytes = filesystem.size(df.sparkSession, path)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // _LEAST_PARSE_BYTES, num_cores)
    return (
        df.repartition(num_partitions)
        if num_partitions > max(size_bytes // _LEAST_SCAN_BYTES, 1)
        else df
    )
