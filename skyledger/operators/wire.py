"""Serialize position reports to JSON messages and deserialize them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.clock import format_iso_timestamp, parse_iso_timestamp
from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.json_text import with_parsed_json
from skyledger.schemas import REPORT_COLUMNS, WIRE_REPORT_SCHEMA


def decode_reports(
    messages: DataFrame, fields: Sequence[str] = WIRE_REPORT_SCHEMA.names
) -> DataFrame:
    """Replace each message's ``value`` with the parsed report fields and ``event_time``, preserving the row count.

    A type mismatch nulls only the affected field, while anything other than a well-formed JSON object
    yields an all-null report. ``timestamp`` is always decoded; the parser skips any other field
    that is not in ``fields``.
    """
    pruned_schema = StructType(
        [field for field in WIRE_REPORT_SCHEMA if field.name in {"timestamp", *fields}]
    )
    passthrough_columns = [name for name in messages.columns if name != "value"]
    return (
        with_parsed_json(
            messages, "report", F.col("value").cast("string"), pruned_schema
        )
        .select(*passthrough_columns, "report.*")
        .withColumn(
            "event_time", evaluate_once(parse_iso_timestamp(F.col("timestamp")))
        )
    )


def encode_reports(reports: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Serialize the report fields present in ``reports`` to a UTF-8 JSON ``value`` column.

    The columns in ``carry`` are passed through as separate columns and are not added to the payload.
    """
    timestamped_reports = reports.withColumn(
        "timestamp", format_iso_timestamp("event_time")
    )
    payload = F.struct(
        *(
            name
            for name in WIRE_REPORT_SCHEMA.names
            if name in timestamped_reports.columns
        )
    )
    return timestamped_reports.select(
        *carry,
        F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, filling report fields missing from a feed with nulls."""
    merged = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds
    )
    return merged.select(*(name for name in REPORT_COLUMNS if name in merged.columns))
