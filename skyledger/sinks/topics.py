"""Producer sinks: a Kafka topic, or a folder of records that the consumer can read as a topic."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import filesystem
from skyledger.sinks.folders import (
    SUCCESS_MARKER,
    PARQUET,
    BatchFolder,
    list_committed_folders,
)


class Topic(Protocol):
    """Publishes each row's ``value`` column as an unkeyed message. Multiple producers may share a topic."""

    def publish(self, messages: DataFrame, label: str) -> None: ...


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery: the label is ignored, so a retried batch is published again."""

    brokers: str
    name: str

    def publish(self, messages: DataFrame, label: str) -> None:
        writer = messages.select("value").write.format("kafka").mode("append")
        writer.option("kafka.bootstrap.servers", self.brokers).option(
            "topic", self.name
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic that publishes each label only once and preserves all columns, not just ``value``.

    Spark's built-in file sink is unsuitable: it keeps one metadata log per folder, so it skips a
    producer's batch if another producer has already used the same batch number.
    """

    spark: SparkSession
    path: str

    def publish(self, messages: DataFrame, label: str) -> None:
        """Stage the batch in a hidden folder and move it into place once committed, as consumers read any visible file.

        If a non-atomic folder move was interrupted, a retry moves the remaining files.
        """
        target_path = BatchFolder(self.spark, self.path, messages.schema).folder(label)
        staging_path = f"{self.path}/_{label}"
        if not filesystem.glob(self.spark, target_path):
            PARQUET.replace(messages, staging_path)
            filesystem.move(self.spark, staging_path, target_path)
        elif list_committed_folders(self.spark, staging_path):
            for staged_file in [
                *filesystem.glob(self.spark, f"{staging_path}/part-*"),
                f"{staging_path}/{SUCCESS_MARKER}",
            ]:
                if not filesystem.is_file(
                    self.spark,
                    target_file := f"{target_path}/{staged_file.rpartition('/')[2]}",
                ):
                    filesystem.move(self.spark, staged_file, target_file)

    def read(self, schema: StructType) -> DataFrame:
        return BatchFolder(self.spark, self.path, schema).read()
