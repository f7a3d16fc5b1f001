"""Reconciliation checks between outputs that should agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import window_start
from skyledger.operators.figures import LIVE_COUNTS


def reconcile_histories(csv_history: DataFrame, table_history: DataFrame) -> DataFrame:
    """Compare the row count and latest event time per flight id between the CSV history and the history table."""
    sides = {"csv": csv_history, "table": table_history}
    csv_rows, table_rows = (
        df.select(F.lit(side).alias("side"), "flight_id", "event_time")
        for side, df in sides.items()
    )
    return (
        csv_rows.unionByName(table_rows)
        .groupBy("flight_id")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_rows")
                for side in sides
            ),
            *(
                F.max(F.when(F.col("side") == side, F.col("event_time"))).alias(
                    f"{side}_last_time"
                )
                for side in sides
            ),
        )
    )


def reconcile_counts(live_counts: DataFrame, history: DataFrame) -> DataFrame:
    """Compare live counts with history row counts per minute and status; null event times get a null minute."""
    minute = window_start("event_time", LIVE_COUNTS.window).alias("window_start")
    live_rows = live_counts.select(
        "window_start", "status", "flight_count", F.lit(0).alias("history_rows")
    )
    history_rows = history.select(
        minute, "status", F.lit(0).alias("flight_count"), F.lit(1).alias("history_rows")
    )
    sums = (F.sum(name).alias(name) for name in ("flight_count", "history_rows"))
    return (
        live_rows.unionByName(history_rows).groupBy("window_start", "status").agg(*sums)
    )
