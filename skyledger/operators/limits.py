"""Validate rows against table constraints before writing, so that one invalid value cannot fail a stream."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, VarcharType

from skyledger.schemas import TypedTable


class _ConstraintCheck(NamedTuple):
    column_name: str
    reason: str
    fails: Column


def with_rejection_reason(
    df: DataFrame, table: TypedTable, supports_nul: bool = True
) -> DataFrame:
    """Add the ``reason`` and ``column_name`` of each row's first constraint violation; both are null for valid rows.

    Checks apply in the order null_key, too_long, overflow, nul_character, duplicate_key. Set
    ``supports_nul`` to false to enable nul_character for databases that cannot store NUL (0x00) in text.
    """
    checks = list(_build_constraint_checks(table))
    if not supports_nul:
        varchar_columns = (
            field.name
            for field in table.columns
            if isinstance(field.dataType, VarcharType)
        )
        checks += [
            _ConstraintCheck(name, "nul_character", F.col(name).contains("\0"))
            for name in varchar_columns
        ]
    if table.key:
        df = df.withColumn(
            "key_uses", F.count("*").over(Window.partitionBy(*table.key))
        )
        checks.append(
            _ConstraintCheck(
                ",".join(table.key), "duplicate_key", F.col("key_uses") > 1
            )
        )
    rejection_columns = {
        "column_name": F.coalesce(
            *(F.when(check.fails, check.column_name) for check in checks)
        ),
        "reason": F.coalesce(*(F.when(check.fails, check.reason) for check in checks)),
    }
    return df.withColumns(rejection_columns).drop("key_uses")


def select_valid_rows(checked_df: DataFrame, table: TypedTable) -> DataFrame:
    """Return the rows that passed ``with_rejection_reason``, cast to the table's schema.

    Decimals are rounded half away from zero.
    """
    return checked_df.filter(F.col("reason").isNull()).select(
        *(F.col(f.name).try_cast(f.dataType) for f in table.schema)
    )


def refused(checked_df: DataFrame) -> DataFrame:
    """Return the rows rejected by ``with_rejection_reason``, unchanged."""
    return checked_df.filter(F.col("reason").isNotNull())


def find_constraint_violations(
    df: DataFrame, table: TypedTable, id_column: str
) -> DataFrame:
    """Return one row per value that violates a constraint of ``table``, with the length of any oversized string."""
    checks = list(_build_constraint_checks(table))
    check_results = (
        F.struct(
            check.fails.alias("fails"),
            F.lit(check.column_name).alias("column_name"),
            F.lit(check.reason).alias("reason"),
            (
                F.length(check.column_name)
                if check.reason == "too_long"
                else F.lit(None)
            ).alias("text_length"),
        )
        for check in checks
    )
    invalid_df = df.filter(reduce(operator.or_, (check.fails for check in checks)))
    return (
        invalid_df.select(id_column, F.inline(F.array(*check_results)))
        .filter("fails")
        .drop("fails")
    )


def _build_constraint_checks(table: TypedTable) -> Iterator[_ConstraintCheck]:
    for name in table.key:
        yield _ConstraintCheck(name, "null_key", F.col(name).isNull())
    for field in table.columns:
        if isinstance(field.dataType, VarcharType):
            yield _ConstraintCheck(
                field.name, "too_long", F.length(field.name) > field.dataType.length
            )
    for field in table.columns:
        if isinstance(field.dataType, DecimalType):
            yield _ConstraintCheck(
                field.name,
                "overflow",
                F.abs(field.name) >= _overflow_threshold(field.dataType),
            )
        elif isinstance(field.dataType, IntegerType):
            yield _ConstraintCheck(
                field.name, "overflow", ~F.col(field.name).between(-(2**31), 2**31 - 1)
            )


def _overflow_threshold(decimal_type: DecimalType) -> float:
    """Return the smallest absolute value that overflows ``decimal_type`` after rounding."""
    return float(
        10 ** (decimal_type.precision - decimal_type.scale)
        - Decimal("0.5").scaleb(-decimal_type.scale)
    )
