"""Helpers for building small test inputs. All flights, locations and messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import INPUT_TABLES
from skyledger.sources.tables import table_path

START_TIME = datetime(2025, 3, 5, tzinfo=UTC)


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows. The first column defaults to the 1-based row number."""
    schema = to_arrow_schema(INPUT_TABLES[table_name])
    decimal_cols = [field.name for field in schema if pa.types.is_decimal(field.type)]
    records = [
        {
            schema.names[0]: i,
            **row,
            **{
                c: Decimal(f"{row[c]:.4f}")
                for c in decimal_cols
                if row.get(c) is not None
            },
        }
        for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_input_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append one Parquet file to an input table."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores hidden files, so write to one and rename it to keep running streams from reading a partial file.
    temp_path = table_dir / ".landing"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else build_arrow_table(table_name, rows),
        temp_path,
    )
    temp_path.rename(table_dir / f"{uuid4().hex}.parquet")


def stored(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, table_name))


def message(
    message_id: int,
    time: datetime | None = None,
    published_at: datetime | None = None,
    **report,
) -> dict:
    """Build a topic record with event time ``time``, which is also the default for ``published_at``."""
    if time:
        report["timestamp"] = time.isoformat()
    return {
        "message_id": message_id,
        "topic_partition": 0,
        "topic_offset": message_id,
        "published_at": published_at or time or START_TIME,
        "value": json.dumps(report).encode(),
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*(columns or df.columns))
    rows = (tuple(row.values()) for row in selected_df.toArrow().to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema as ``df`` that fails any task evaluating its rows."""
    return df.repartition(1).where(
        F.assert_true(F.spark_partition_id() < 0, "made to fail").isNull()
    )
