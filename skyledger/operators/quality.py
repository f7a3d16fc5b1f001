"""Data quality checks on messages and history for missing, late, duplicate and ambiguous records."""

from __future__ import annotations

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from skyledger.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    utc_date,
    window_index,
    window_start,
    window_start_time,
)
from skyledger.functions.json_text import with_parsed_json
from skyledger.functions.reports import (
    PHASES,
    VALID_MEASURE_RANGES,
    MONITORED_REGION,
    BoundingBox,
    has_valid_position,
    has_known_flight_id,
    null_if_empty,
    all_not_null,
)
from skyledger.operators.measures import (
    max_measure,
    min_measure,
    merge_agg_exprs,
    row_agg_exprs,
    count_measure,
    total,
)
from skyledger.operators.ordering import KeyOrder
from skyledger.operators.routes import with_airport_coordinates
from skyledger.operators.skew import find_hot_keys, salted_join
from skyledger.operators.summaries import compute_exact_percentiles
from skyledger.operators.wire import decode_reports
from skyledger.schemas import REPORT_COLUMNS, TEXT, WIRE_REPORT_SCHEMA
from skyledger.workspace import stage

_HOUR_MINUTES = HOUR // MINUTE


def compute_field_quality(messages: DataFrame) -> DataFrame:
    """Count messages per hour and report field by outcome: unreadable, absent, sent_null, invalid or usable.

    There are few distinct outcome combinations, so messages are aggregated by combination before exploding by field.
    """
    outcomes = ("unreadable", "absent", "sent_null", "invalid", "usable")
    unreadable, absent, sent_null, invalid, usable = range(len(outcomes))
    field_to_column = dict(zip(WIRE_REPORT_SCHEMA.names, REPORT_COLUMNS))

    def classify_field(field: str) -> Column:
        return (
            F.when(all_not_null(field_to_column[field]), usable)
            .when(~F.col("doubtful") | ~F.map_contains_key("sent", field), absent)
            .when(~all_not_null("sent"), unreadable)
            .when(F.try_element_at("sent", F.lit(field)).isNull(), sent_null)
            .otherwise(invalid)
        )

    # A null field is absent if the message is parseable and does not contain its name, even in escaped form.
    # Only the remaining messages are reparsed to inspect their raw values.
    text = F.col("text")
    present_but_null = (
        ~all_not_null(column) & text.contains(f'"{field}"')
        for field, column in field_to_column.items()
    )
    needs_reparse = reduce(
        operator.or_,
        present_but_null,
        ~all_not_null("event_time") | text.contains("\\u00"),
    )
    reports = decode_reports(
        messages.select(
            "published_at", "value", F.col("value").cast("string").alias("text")
        )
    )
    reparsed = with_parsed_json(
        reports.withColumn("doubtful", needs_reparse),
        "sent",
        F.when(F.col("doubtful"), text),
        MapType(TEXT, TEXT),
    )
    hour = window_start("published_at", HOUR).alias("hour_start")
    combinations = reparsed.groupBy(
        hour, F.array(*map(classify_field, field_to_column)).alias("outcomes")
    ).count()
    counts = (
        F.sum(F.when(F.col("outcome") == code, F.col("count")).otherwise(0))
        for code in range(len(outcomes))
    )
    return (
        combinations.select(
            "hour_start", "count", F.posexplode("outcomes").alias("field_no", "outcome")
        )
        .groupBy(
            "hour_start",
            F.get(F.lit(WIRE_REPORT_SCHEMA.names), "field_no").alias("field_name"),
        )
        .agg(*(count.alias(name) for count, name in zip(counts, outcomes)))
    )


def audit_topic_partitions(messages: DataFrame) -> DataFrame:
    """Report missing offsets and the lag of out-of-order events for each topic partition.

    A topic has few partitions, so each one is a hot key. The required columns are materialized
    once so that the sliced running maximum does not decode the messages again.
    """
    sort_cols = ["topic_offset", "event_time", "message_id"]
    times = stage(
        decode_reports(messages, fields=()).select("topic_partition", *sort_cols),
        "message-times",
    )
    # Event times ascend within an offset, so only lower offsets can push the running maximum past a message's time.
    with_max_time = KeyOrder(times, ["topic_partition"], sort_cols).with_running(
        times, newest=max_measure("event_time")
    )
    lag = F.coalesce(micros_between("event_time", "newest"), F.lit(0))
    measures = {
        "messages": count_measure(),
        "first_offset": min_measure("topic_offset"),
        "last_offset": max_measure("topic_offset"),
        "out_of_order": total((lag > 0).cast("int")),
        "over_10_minutes": total((lag > to_micros(10 * MINUTE)).cast("int")),
        "max_lag_seconds": max_measure(lag / to_micros(SECOND)),
    }
    distinct_offset_count = F.bitmap_count(
        F.bitmap_construct_agg(F.bitmap_bit_position("topic_offset"))
    )
    partition_stats = (
        with_max_time.groupBy("topic_partition", F.bitmap_bucket_number("topic_offset"))
        .agg(distinct_offset_count.alias("used"), *row_agg_exprs(measures))
        .groupBy("topic_partition")
        .agg(F.sum("used").alias("used"), *merge_agg_exprs(measures))
    )
    return partition_stats.select(
        "topic_partition",
        "messages",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("used")).alias(
            "missing_offsets"
        ),
        "out_of_order",
        "over_10_minutes",
        "max_lag_seconds",
    )


def ingest_delay(history: DataFrame, late_after: timedelta = MINUTE) -> DataFrame:
    """Compute ingestion latency statistics, with exact percentiles, per ingestion hour and source."""
    delays = history.filter(all_not_null("event_time")).select(
        F.struct(window_start("ingested_at", HOUR).alias("hour_start"), "source").alias(
            "feed_hour"
        ),
        micros_between("event_time", "ingested_at").alias("delay"),
    )
    measures = {
        "early": total((F.col("delay") < 0).cast("int")),
        "late": total((F.col("delay") > to_micros(late_after)).cast("int")),
        "max": max_measure("delay"),
    }
    return compute_exact_percentiles(
        delays, "feed_hour", "delay", (50, 99), **measures
    ).select(
        "feed_hour.*",
        F.col("size").alias("reports"),
        "early",
        "late",
        *(
            (F.col(name) / to_micros(SECOND)).alias(f"{name}_seconds")
            for name in ("p50", "p99", "max")
        ),
    )


def count_history_faults(
    history: DataFrame, airports: DataFrame, region: BoundingBox = MONITORED_REGION
) -> DataFrame:
    """Compute the count and fraction of stored reports with each fault type, per ingestion date and source.

    A report can have several faults. Coordinates count as swapped if they fall in ``region`` only when exchanged.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    flight_id = F.col("flight_id")
    swapped_region = BoundingBox(
        region.lon_min, region.lat_min, region.lon_max, region.lat_max
    )
    unknown_airport_checks = (
        all_not_null(end) & ~all_not_null(f"{end}_lat")
        for end in ("origin", "destination")
    )
    faults = {
        "no_time": ~all_not_null("event_time"),
        "timed_after_storage": F.col("event_time") > F.col("ingested_at"),
        "no_flight_id": ~has_known_flight_id(),
        "padded_flight_id": flight_id != F.trim(flight_id),
        "no_position": ~all_not_null("latitude", "longitude"),
        "off_the_globe": ~has_valid_position(),
        "zero_position": (latitude == 0) & (longitude == 0),
        "swapped_position": swapped_region.holds_position() & ~region.holds_position(),
        **{
            f"absurd_{name}": ~F.col(name).between(*limits)
            for name, limits in VALID_MEASURE_RANGES.items()
        },
        "unknown_status": ~F.col("status").isin(*PHASES),
        "unlisted_airport": reduce(operator.or_, unknown_airport_checks),
    }
    return (
        with_airport_coordinates(history, airports, "origin", "destination")
        .groupBy(utc_date("ingested_at").alias("ingested_date"), "source")
        .agg(
            F.count("*").alias("stored"),
            *(F.count_if(condition).alias(name) for name, condition in faults.items()),
        )
        .unpivot(
            ["ingested_date", "source", "stored"], list(faults), "fault", "reports"
        )
        .select(
            "ingested_date",
            "source",
            "fault",
            "reports",
            (F.col("reports") / F.col("stored")).alias("share"),
        )
    )


def find_shared_flight_ids(history: DataFrame) -> DataFrame:
    """Find flight ids reported with multiple addresses or multiple routes in the same minute.

    Flights report about once a minute, so grouping by minute barely reduces the data. Only the
    hours in which two addresses or two routes overlap are therefore expanded to minute granularity.
    """
    hour_keys = ["flight_id", "hour"]
    usage = stage(_aggregate_hourly_usage(history), "flight-id-uses")
    has_overlap = F.sum(F.bit_count("minutes")) > F.bit_count(F.bit_or("minutes"))
    hours = usage.groupBy(*hour_keys, "kind").agg(has_overlap.alias("overlap"))
    overlap_hours = hours.filter("overlap").select(*hour_keys).distinct()
    minute_counts = (
        salted_join(
            usage,
            overlap_hours,
            hour_keys,
            find_hot_keys(usage, hour_keys),
            spread_by="name",
        )
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_HOUR_MINUTES - 1))))
        .filter(F.bit_get("minutes", "bit") == 1)
        .groupBy(
            "flight_id",
            window_start_time(
                F.col("hour") * _HOUR_MINUTES + F.col("bit"), MINUTE
            ).alias("minute"),
        )
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(kind)
                for kind in ("addresses", "routes")
            )
        )
    )
    return (
        minute_counts.filter(F.greatest("addresses", "routes") >= 2)
        .groupBy("flight_id")
        .agg(
            F.count("*").alias("shared_minutes"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.max("addresses").alias("max_addresses"),
            F.max("routes").alias("max_routes"),
        )
    )


def _aggregate_hourly_usage(history: DataFrame) -> DataFrame:
    """Build a bitmask of active ``minutes`` per flight id, ``hour`` and address or route (``kind``, ``name``)."""
    minute = F.pmod(window_index("event_time", MINUTE), F.lit(_HOUR_MINUTES)).cast(
        "int"
    )
    address = F.when(F.col("icao24") != "", F.array("icao24"))
    route = F.when(
        (F.col("origin") != "") & (F.col("destination") != ""),
        F.array("origin", "destination"),
    )
    return (
        history.filter(all_not_null("flight_id", "event_time"))
        .groupBy(
            "flight_id",
            window_index("event_time", HOUR).alias("hour"),
            "icao24",
            "origin",
            "destination",
        )
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), minute)).alias(
                "minutes"
            )
        )
        .unpivot(
            ["flight_id", "hour", "minutes"],
            [address.alias("addresses"), route.alias("routes")],
            "kind",
            "name",
        )
        .filter(all_not_null("name"))
        .groupBy("flight_id", "hour", "kind", "name")
        .agg(F.bit_or("minutes").alias("minutes"))
    )


def deduplicate_reports(history: DataFrame) -> DataFrame:
    """Deduplicate identical reports, keeping the row with the lowest id and adding the group size as ``copies``."""
    deduplicated = history.groupBy(*REPORT_COLUMNS).agg(
        F.min("id").alias("id"),
        F.min_by("ingested_at", "id").alias("ingested_at"),
        F.count("*").alias("copies"),
    )
    return deduplicated.select("id", *REPORT_COLUMNS, "ingested_at", "copies")
