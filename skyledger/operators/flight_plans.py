"""Compare filed flight plans with actual flight data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    MINUTE,
    elapsed_time,
    floor_div,
    to_micros,
    micros_between,
    window_index,
)
from skyledger.functions.reports import all_not_null
from skyledger.operators.measures import min_measure, total
from skyledger.operators.ordering import KeyOrder
from skyledger.operators.routes import clamp_route_fraction
from skyledger.operators.skew import find_hot_keys, salted_join

# A report matches a plan if the join key is equal and its event time is within these offsets of the planned time.
TRIP_KEY = ("flight_id", "origin", "destination")
EARLIEST, LATEST = -30 * MINUTE, 6 * HOUR


def compute_plan_completion(routes: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the latest progress of each plan, including plans without readings and readings without a plan."""
    reading = F.struct(
        "reported_at", "progress_id", clamp_route_fraction().alias("fraction")
    )
    progress_by_route = (
        progress.filter(all_not_null("route_id"))
        .groupBy("route_id")
        .agg(
            F.count_distinct("progress_id").alias("readings"),
            F.max(
                F.when(
                    all_not_null("reported_at") & clamp_route_fraction().isNotNull(),
                    reading,
                )
            ).alias("last"),
        )
    )
    stage = (
        F.when(F.col("filed").isNull(), "unfiled")
        .when(F.col("last").isNull(), "not_started")
        .when(F.col("last.fraction") == 1, "arrived")
        .otherwise("under_way")
    )
    return (
        routes.select("route_id", F.lit(True).alias("filed"))
        .join(progress_by_route, "route_id", "full")
        .select(
            "route_id",
            F.coalesce("readings", F.lit(0)).alias("readings"),
            F.col("last.reported_at").alias("last_reported_at"),
            F.col("last.fraction").alias("last_fraction"),
            stage.alias("stage"),
        )
    )


def departure_delays(routes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the matching report count, first report time and departure delay for each plan.

    To avoid a range join, each trip's reports and plan boundaries are scanned once in descending
    time order. A plan's report count is the difference between the running counts at its two
    boundaries, and its first report time is the running minimum at its earlier boundary.
    """

    def build_boundary(offset: timedelta, side: int) -> Column:
        negated_micros = -(F.unix_micros("planned_at") + to_micros(offset))
        return F.struct(negated_micros.alias("backwards"), F.lit(side).alias("side"))

    reports = history.select(
        *TRIP_KEY,
        "id",
        (-F.unix_micros("event_time")).alias("backwards"),
        F.lit(0).alias("side"),
    )
    boundaries = routes.select(
        *TRIP_KEY,
        F.col("route_id").alias("id"),
        F.inline(F.array(build_boundary(LATEST, -1), build_boundary(EARLIEST, 1))),
    )
    events = reports.unionByName(boundaries)
    is_report = F.col("side") == 0
    is_valid = all_not_null(*TRIP_KEY, "backwards")
    ordering = KeyOrder(
        events,
        TRIP_KEY,
        ["backwards", "side", "id"],
        prepare=lambda df: df.filter(is_valid),
    )
    report_time = F.when(is_report, -F.col("backwards"))
    plan_stats = (
        ordering.with_running(
            ordering.rows,
            passed=total(is_report.cast("int")),
            last=min_measure(report_time),
        )
        .filter(~is_report)
        .groupBy(F.col("id").alias("route_id"))
        .agg(
            F.sum(F.col("side") * F.col("passed")).alias("matched"),
            F.min("last").alias("earliest"),
        )
    )
    first_seen = F.when(F.col("matched") > 0, F.timestamp_micros("earliest"))
    return routes.join(plan_stats, "route_id", "left").select(
        "route_id",
        "flight_id",
        "planned_at",
        F.coalesce("matched", F.lit(0)).alias("reports"),
        first_seen.alias("first_seen"),
        elapsed_time("planned_at", first_seen).alias("delay_seconds"),
    )


def match_plans(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per matching (report, plan) pair.

    The join key includes a time bucket, so each report is joined only to plans scheduled near its
    event time rather than to every plan with the same trip key.
    """
    bucket_size = (LATEST - EARLIEST) / 2
    first_bucket, last_bucket = (
        floor_div(
            F.unix_micros("planned_at") + to_micros(offset), to_micros(bucket_size)
        )
        for offset in (EARLIEST, LATEST)
    )
    bucketed_reports = reports.withColumn(
        "block", window_index("event_time", bucket_size)
    )
    bucketed_plans = routes.select(
        "route_id",
        *TRIP_KEY,
        "planned_at",
        F.explode(F.sequence(first_bucket, last_bucket)).alias("block"),
    )
    join_keys = [*TRIP_KEY, "block"]
    joined = salted_join(
        bucketed_reports,
        bucketed_plans,
        join_keys,
        find_hot_keys(bucketed_reports, join_keys),
        spread_by="message_id",
    )
    in_time_range = micros_between("planned_at", "event_time").between(
        to_micros(EARLIEST), to_micros(LATEST)
    )
    return joined.filter(in_time_range).select("message_id", "route_id", "planned_at")
