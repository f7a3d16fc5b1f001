"""Parse the lines of CSV history files into typed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skyledger.functions.clock import parse_iso_timestamp
from skyledger.functions.evaluation import evaluate_once
from skyledger.schemas import REPORT_COLUMNS, TEXT, WIRE_REPORT_SCHEMA

# CSV dialect: fields may be double-quoted, and embedded quotes are escaped with a backslash.
_CSV_OPTIONS = {"quote": '"', "escape": "\\", "columnNameOfCorruptRecord": "malformed"}
_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|(?!")[^,]*+)'
_LINE_PATTERN = (
    rf"(?s)\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(REPORT_COLUMNS) - 1}}}\z"
)
_LINE_SCHEMA = StructType([*WIRE_REPORT_SCHEMA, StructField("malformed", TEXT)])


def extract_data_lines(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into rows of ``file_name`` and ``line``, skipping the header."""
    lines = files.select(
        "file_name", F.posexplode(F.split("content", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line_no") > 0).drop("line_no")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line into ``file_name``, ``line``, the ``good`` flag and the report columns.

    ``good`` is true if the line has exactly the expected fields, all its quotes are closed, and its
    timestamp and numeric values parse. Empty fields become null.
    """
    parsed_df = (
        lines.filter(F.col("line") != "")
        .withColumn(
            "fields",
            evaluate_once(
                F.from_csv("line", _LINE_SCHEMA.simpleString(), _CSV_OPTIONS)
            ),
        )
        .select("file_name", "line", "fields.*")
        .withColumn(
            "event_time", evaluate_once(parse_iso_timestamp(F.col("timestamp")))
        )
    )
    has_valid_quotes = ~F.col("line").contains('"') | F.col("line").rlike(_LINE_PATTERN)
    has_valid_timestamp = F.col("timestamp").isNull() | F.col("event_time").isNotNull()
    is_valid = F.col("malformed").isNull() & has_valid_timestamp & has_valid_quotes
    return parsed_df.select(
        "file_name", "line", is_valid.alias("good"), *REPORT_COLUMNS
    )
