"""Helpers for order-insensitive result comparison and query plan inspection."""

from __future__ import annotations

import inspect
import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.plans import jobs
from skyledger.schemas import INPUT_TABLES
from skyledger.session import overridden
from skyledger.sources.tables import table_path

JOBS = jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables under ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                err_msg=name,
            )
        elif actual_col != expected_col.cast(actual_col.type):
            index = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )


def get_physical_plan(df: DataFrame) -> str:
    no_truncation_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with overridden(df.sparkSession, no_truncation_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def measure_max_output_rows(df: DataFrame, node_name: str = "") -> int:
    """Execute ``df`` and return the largest ``numOutputRows`` among plan nodes whose name contains ``node_name``."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    metrics = (
        node.metrics().get("numOutputRows")
        for node in nodes
        if node_name in node.nodeName()
    )
    return max(metric.get().value() for metric in metrics if metric.isDefined())


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    exact = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded = [
        pa.array(column.to_numpy().round(6))
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        exact + rounded, names=[str(index) for index in range(table.num_columns)]
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
