"""Long-term history storage: an archive partitioned by event date, and a table loaded from CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from skyledger.functions.clock import HOUR, utc_date, window_index
from skyledger.operators.csv_lines import parse_lines
from skyledger.schemas import (
    FLAG,
    FLIGHT_EVENTS,
    REPORT_SCHEMA,
    REPORT_COLUMNS,
    TEXT,
    build_schema,
)
from skyledger.sinks.folders import BatchFolder


@dataclass(frozen=True)
class DailyArchive:
    """A Parquet archive of history rows, partitioned by UTC event date."""

    spark: SparkSession
    path: str

    def write(self, history: DataFrame, days: Sequence[date] | None = None) -> None:
        """Overwrite only the date partitions present in ``history``, optionally restricted to ``days``.

        Rows are clustered by hour, so readers can use file statistics to skip most files in a large
        partition. Rebalancing coalesces low-volume hours and splits skewed ones across tasks.
        """
        dated_df = history.withColumn("event_date", utc_date("event_time"))
        if days is not None:
            dated_df = dated_df.filter(F.col("event_date").isin(*days))
        rebalanced_df = (
            dated_df.withColumn("hour", window_index("event_time", HOUR))
            .hint("rebalance", "hour")
            .drop("hour")
        )
        writer = rebalanced_df.write.partitionBy("event_date")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        schema = StructType(
            [*FLIGHT_EVENTS.schema, *build_schema(event_date=DateType())]
        )
        return self.spark.read.schema(schema).parquet(self.path)

    def manifest(self) -> DataFrame:
        """Summarize the archive by event date and source."""
        return (
            self.read()
            .groupBy("event_date", "source")
            .agg(
                F.count("*").alias("reports"),
                F.count_distinct("flight_id").alias("flights"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
        )


class LoadedFiles:
    """Stores lines ingested from CSV history files, loading each file only once.

    Valid and quarantined lines are committed in a single write, so each load is atomic and the
    stored file names are an exact record of what has been loaded.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType(
            [*build_schema(file_name=TEXT, good=FLAG, line=TEXT), *REPORT_SCHEMA]
        )
        self._lines = BatchFolder(spark, path, schema)

    def load(self, lines: DataFrame) -> None:
        """Parse and store each ``line`` whose ``file_name`` has not been loaded yet."""
        if self._lines.batches():
            lines = lines.join(
                self._lines.read().select("file_name").distinct(),
                "file_name",
                "left_anti",
            )
        parsed_df = parse_lines(lines).withColumn(
            "line", F.when(~F.col("good"), F.col("line"))
        )
        self._lines.append(parsed_df, uuid4().hex)

    def reports(self) -> DataFrame:
        return self._lines.read().filter("good").select("file_name", *REPORT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._lines.read().filter(~F.col("good")).select("file_name", "line")
