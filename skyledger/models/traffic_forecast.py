"""Forecast each airport's hourly traffic a day ahead."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, HOUR, floor_div, to_micros, micros_between
from skyledger.workspace import stage

_HOURS_PER_DAY = DAY // HOUR


def forecast_traffic(
    history: DataFrame, airports: DataFrame, day: date, days_back: int = 3
) -> DataFrame:
    """Return the actual traffic, a flat baseline and a forecast per listed airport and hour of ``day``.

    The forecast is a weighted average of the airport's mean for that hour and the network-wide
    hourly profile scaled to the airport's volume. The weight is fitted by least squares, predicting
    each of the previous ``days_back`` days from the others (leave-one-day-out).
    """
    if days_back < 2:
        raise ValueError("the blend needs at least two earlier days")
    midnight = datetime.combine(day, time(), UTC)
    in_date_range = (F.col("event_time") >= F.lit(midnight - days_back * DAY)) & (
        F.col("event_time") < F.lit(midnight + DAY)
    )
    hour_offset = floor_div(
        micros_between(F.lit(midnight), "event_time"), to_micros(HOUR)
    )
    counts = (
        history.filter(in_date_range)
        .groupBy(F.col("origin").alias("code"), hour_offset.alias("hour_no"))
        .count()
    )
    hour_range = F.sequence(
        F.lit(-days_back * _HOURS_PER_DAY), F.lit(_HOURS_PER_DAY - 1)
    )
    hour_spine = airports.select("code", F.explode(hour_range).alias("hour_no"))
    is_past = F.col("hour_no") < 0
    departures = F.coalesce("count", F.lit(0))
    hourly_traffic = hour_spine.join(counts, ["code", "hour_no"], "left").withColumns(
        {
            "departures": departures,
            "seen": F.when(is_past, departures).otherwise(0),
            "day_no": floor_div(F.col("hour_no"), _HOURS_PER_DAY),
            "hour": F.pmod("hour_no", F.lit(_HOURS_PER_DAY)),
        }
    )

    def leave_one_out_mean(*keys: str) -> Column:
        """Return the group's mean daily traffic over the past days, excluding the current row's day."""
        group_total, day_total = (
            F.sum("seen").over(Window.partitionBy(*keys, *extra_keys))
            for extra_keys in ((), ("day_no",))
        )
        return (group_total - day_total) / (days_back - is_past.cast("int"))

    hourly_profile = F.try_divide(
        "network", F.sum("network").over(Window.partitionBy("code", "day_no"))
    )
    features_df = (
        hourly_traffic.withColumn("network", leave_one_out_mean("hour"))
        .withColumn(
            "pooled",
            leave_one_out_mean("code") * F.coalesce(hourly_profile, F.lit(0.0)),
        )
        .withColumns(
            {
                "own": leave_one_out_mean("code", "hour"),
                "baseline": leave_one_out_mean("code") / _HOURS_PER_DAY,
            }
        )
    )
    features_df = stage(features_df, "hourly-traffic")
    predictor = F.col("own") - F.col("pooled")
    target = F.col("departures") - F.col("pooled")
    coefficient = (
        features_df.filter(is_past)
        .agg(F.try_divide(F.sum(predictor * target), F.sum(predictor * predictor)))
        .first()[0]
    )
    weight = round(min(max(coefficient or 0.0, 0.0), 1.0), 6)
    return features_df.filter(~is_past).select(
        "code",
        F.timestamp_micros(
            F.unix_micros(F.lit(midnight)) + F.col("hour_no") * to_micros(HOUR)
        ).alias("hour_start"),
        "departures",
        "baseline",
        (weight * F.col("own") + (1 - weight) * F.col("pooled")).alias("forecast"),
    )
