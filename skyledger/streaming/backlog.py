"""Process a large, unordered batch chronologically by splitting it into bounded time ranges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import MINUTE, window_index, window_start_time
from skyledger.operators.skew import RANGE_ROWS, get_int_setting
from skyledger.workspace import staged

BatchWriter = Callable[[DataFrame, str], None]


def make_time_range_writer(
    write_batch: BatchWriter, time_col: str, has_applied: Callable[[str], bool]
) -> BatchWriter:
    """Return a writer that calls ``write_batch`` for consecutive ``time_col`` ranges, each with its own label.

    Input files are unordered, so all available files must arrive in one batch. Ranges are computed
    from exact row counts and are therefore deterministic. A retry resumes after the last range for
    which ``has_applied`` is true.
    """

    def write_ranges(batch_df: DataFrame, label: str) -> None:
        with staged(batch_df, "backlog") as staged_df:
            ranges = _compute_minute_ranges(staged_df, time_col)
            labels = [f"{label}.{first}" for first, _ in ranges]
            resume_index = max(
                (
                    i
                    for i, range_label in enumerate(labels, 1)
                    if has_applied(range_label)
                ),
                default=0,
            )
            for (first, last), range_label in zip(
                ranges[resume_index:], labels[resume_index:]
            ):
                start, end = (
                    window_start_time(F.lit(minute).cast("long"), MINUTE)
                    for minute in (first, last + 1)
                )
                write_batch(
                    staged_df.filter(
                        (F.col(time_col) >= start) & (F.col(time_col) < end)
                    ),
                    range_label,
                )

    return write_ranges


def _compute_minute_ranges(df: DataFrame, time_col: str) -> list[tuple[int, int]]:
    """Return the first and last minute of each range. Only per-minute counts are sorted in a single partition."""
    minute_counts = (
        df.groupBy(window_index(time_col, MINUTE).alias("minute")).count().dropna()
    )
    row_offset = F.sum("count").over(Window.orderBy("minute")) - F.col("count")
    ranges = minute_counts.withColumn(
        "range", F.floor(row_offset / get_int_setting(df.sparkSession, RANGE_ROWS))
    ).groupBy("range")
    return sorted(
        (first, last)
        for _, first, last in ranges.agg(F.min("minute"), F.max("minute")).collect()
    )
