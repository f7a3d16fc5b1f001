"""Aggregates that support partial aggregation and merging."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Measure(NamedTuple):
    """A mergeable aggregate: ``aggregate`` reduces rows or partial results, and ``combine`` merges two values."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> Measure:
    return Measure(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def min_measure(value: Column | str) -> Measure:
    return Measure(value, F.min, F.least)


def max_measure(value: Column | str) -> Measure:
    return Measure(value, F.max, F.greatest)


def count_measure() -> Measure:
    return total(F.lit(1))


def row_agg_exprs(measures: Mapping[str, Measure]) -> list[Column]:
    return [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]


def merge_agg_exprs(measures: Mapping[str, Measure]) -> list[Column]:
    return [measure.aggregate(name).alias(name) for name, measure in measures.items()]
