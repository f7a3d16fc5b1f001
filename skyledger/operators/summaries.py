"""Distinct counts, quantiles and heavy hitters computed with bounded memory per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import floor_div, utc_date
from skyledger.functions.reports import airline, all_not_null
from skyledger.operators.measures import Measure, row_agg_exprs, count_measure
from skyledger.operators.skew import broadcast_if_small
from skyledger.workspace import stage

# HyperLogLog sketches of 2**14 registers take at most 16 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def aircraft_sketches(history: DataFrame) -> DataFrame:
    """Return the report count and a mergeable HyperLogLog sketch of distinct aircraft per country and day."""
    return (
        history.filter(all_not_null("event_time") & (F.col("icao24") != ""))
        .groupBy("origin_country", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg("icao24", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per country and day from the sketches. A null date marks the all-days rollup."""
    grouping_sets = [["origin_country", "event_date"], ["origin_country"]]
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("reports").alias("reports"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"),
    )


def estimate_airline_quantiles(
    history: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5%, 50% and 95% quantiles of speed and altitude per airline and status."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantile_structs = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("readings"),
            F.percentile_approx(
                name, list(quantiles.values()), math.ceil(1 / rank_error)
            ).alias("values"),
        )
        for name in ("speed_kmh", "altitude_ft")
    )
    return (
        history.groupBy(airline(), "status")
        .agg(F.array(*quantile_structs).alias("spreads"))
        .select("airline", "status", F.inline("spreads"))
        .filter(F.col("readings") > 0)
        .withColumns(
            {name: F.get("values", index) for index, name in enumerate(quantiles)}
        )
        .drop("values")
    )


def find_frequent_flight_ids(history: DataFrame, k: int = 200) -> DataFrame:
    """Return the flight ids that account for at least ``1 / k`` of their source's reports, with exact counts.

    At most ``k`` ids can meet that threshold, so only each source's top ``k`` are joined to its total.
    """
    counts = (
        history.filter(all_not_null("source", "flight_id"))
        .groupBy("source", "flight_id")
        .count()
    )
    totals = counts.groupBy("source").agg(F.sum("count").alias("source_reports"))
    rank = F.row_number().over(
        Window.partitionBy("source").orderBy(F.desc("count"), "flight_id")
    )
    return (
        counts.withColumn("place", rank)
        .filter(F.col("place") <= k)
        .join(totals, "source")
        .filter(F.col("count") * k >= F.col("source_reports"))
        .select(
            "source",
            "flight_id",
            "source_reports",
            F.col("count").alias("estimated_reports"),
        )
    )


def compute_exact_percentiles(
    df: DataFrame,
    group_col: str,
    value: str,
    percentiles: Sequence[int],
    **measures: Measure,
) -> DataFrame:
    """Compute ``size``, the measures and nearest-rank percentiles ``p<n>`` of an integer column per non-null group.

    No group is ever fully sorted or held in memory. The first pass builds a histogram to find the bin
    containing each rank; the second counts each distinct value in those bins only. Bin width grows
    with the square root of the value, which keeps both the number of bins and their width small.
    """
    binned = df.withColumn("bin", F.floor(F.signum(value) * F.sqrt(F.abs(value)) / 16))
    measures, group_window = {"size": count_measure(), **measures}, Window.partitionBy(
        group_col
    )

    def filter_to_target_rank(counts: DataFrame, order_col: str) -> DataFrame:
        preceding_count = F.sum("count").over(
            Window.partitionBy(group_col, "percent").orderBy(order_col)
        ) - F.col("count")
        return counts.withColumn("rank", F.col("rank") - preceding_count).filter(
            F.col("rank").between(1, F.col("count"))
        )

    histogram = (
        binned.groupBy(group_col, "bin")
        .agg(F.count("*").alias("count"), *row_agg_exprs(measures))
        .withColumns(
            {
                name: measure.aggregate(name).over(group_window)
                for name, measure in measures.items()
            }
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("rank", floor_div(F.col("size") * F.col("percent") + 99, 100))
    )
    target_bins = stage(
        filter_to_target_rank(histogram, "bin").drop("count"), "percentile-bins"
    )
    value_counts = (
        binned.join(broadcast_if_small(target_bins), [group_col, "bin"])
        .groupBy(*target_bins.columns, value)
        .count()
    )
    percentile_exprs = (
        F.max(F.when(F.col("percent") == percent, F.col(value))).alias(f"p{percent}")
        for percent in percentiles
    )
    return (
        filter_to_target_rank(value_counts, value)
        .groupBy(group_col, *measures)
        .agg(*percentile_exprs)
    )
