"""Helpers to avoid repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is evaluated once per row.

    When the optimiser pushes a filter below a projection, it inlines the projected expression at
    every reference. A generator blocks this predicate pushdown.
    """
    return F.explode(F.array(expr))
