"""Parquet and CSV folders that support batch appends or full overwrites."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import filesystem
from skyledger.functions.clock import DAY, window_index

# Spark creates this marker file in the output folder once the whole write has been committed.
SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        writer = (
            df.write.format(self.name)
            .options(**self.write_options)
            .option("partitionOverwriteMode", "static")
        )
        return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)

    def replace(self, df: DataFrame, path: str) -> None:
        self.writer(df).mode("overwrite").save(path)

    def read(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        return (
            spark.read.format(self.name)
            .schema(schema)
            .options(**self.read_options)
            .load(list(paths))
        )


PARQUET = FileFormat("parquet")

# Lossless CSV: timestamps keep microsecond precision, and strings keep whitespace and line breaks.
# Null is written as an empty field and an empty string as "". The reader can only distinguish them
# if nullValue is some other string, so it is set to a sentinel built from Unicode noncharacters.
_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV = FileFormat(
    "csv",
    # Multiline CSV files are not splittable, so cap them at about 128 MB.
    write_options={
        **_CSV_OPTIONS,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "maxRecordsPerFile": 1_000_000,
    },
    read_options={**_CSV_OPTIONS, "multiLine": True, "nullValue": "\ufdd0null\ufdd1"},
)


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders matching ``pattern`` that contain a success marker."""
    return [
        marker.removesuffix(f"/{SUCCESS_MARKER}")
        for marker in filesystem.glob(spark, f"{pattern}/{SUCCESS_MARKER}")
    ]


def validate_label(label: str) -> str:
    """Check that a batch or load label is safe to use in folder names and SQL literals, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", label):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label


@dataclass(frozen=True)
class BatchFolder:
    """An append-only dataset with one subfolder per batch.

    A batch becomes visible once its write is committed, and a committed label is never rewritten.
    Appends are therefore atomic and idempotent without relying on atomic renames.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: FileFormat = PARQUET

    def folder(self, label: str) -> str:
        return f"{self.path}/batch={validate_label(label)}"

    def batches(self) -> dict[str, str]:
        """Return the folder of each committed batch, keyed by label."""
        return {
            folder.rpartition("=")[2]: folder
            for folder in list_committed_folders(self.spark, f"{self.path}/batch=*")
        }

    def has(self, label: str) -> bool:
        return bool(list_committed_folders(self.spark, self.folder(label)))

    def append(self, df: DataFrame, label: str) -> None:
        if not self.has(label):
            self.file_format.replace(df.select(*self.schema.names), self.folder(label))

    def read(self, without: str | None = None, only: str | None = None) -> DataFrame:
        """Read committed batches, optionally including (``only``) or excluding (``without``) by label prefix."""
        folders = [
            folder
            for label, folder in self.batches().items()
            if label.startswith(only or "")
            and not (without and label.startswith(without))
        ]
        return self.file_format.read(self.spark, self.schema, folders)


@dataclass(frozen=True)
class DailyLog:
    """A single stream's rows, partitioned by the UTC day of ``time`` so readers list only the days they need.

    Rewriting a label overwrites its rows. Only the stream's current batch can be incomplete.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time: str

    def append(self, df: DataFrame, label: str) -> None:
        partition_cols = {
            "day": window_index(self.time, DAY),
            "batch": F.lit(validate_label(label)),
        }
        output_df = (
            df.select(*self.schema.names)
            .withColumns(partition_cols)
            .hint("rebalance", "day")
        )
        output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", list(partition_cols)
        )

    def read(
        self, epoch_days: Iterable[int | str] = ("*",), without: str | None = None
    ) -> DataFrame:
        """Read the partitions for ``epoch_days``, excluding the batch labelled ``without``."""
        folders = (
            folder
            for day in epoch_days
            for folder in filesystem.glob(self.spark, f"{self.path}/day={day}/batch=*")
        )
        return PARQUET.read(
            self.spark,
            self.schema,
            [folder for folder in folders if not folder.endswith(f"={without}")],
        )
