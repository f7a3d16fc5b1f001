"""Data quality jobs for the feeds, the report topic and the flight history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import live_feed, quality, summaries
from skyledger.operators.figures import (
    METRICS,
    required_fields,
    restack,
    compute_stacked_metrics,
    unstack,
)
from skyledger.operators.limits import (
    find_constraint_violations,
    refused,
    with_rejection_reason,
)
from skyledger.operators.wire import decode_reports
from skyledger.plans import sql_parts as sql
from skyledger.schemas import FLIGHT_EVENTS, WIRE_REPORT_SCHEMA
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import stage


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report value that the typed history table would refuse, with the reason."""
    return find_constraint_violations(
        decode_reports(read_table(spark, data_dir, "report_messages")),
        FLIGHT_EVENTS,
        "message_id",
    )


REJECTED_REPORTS_SQL = f"""
    SELECT message_id, column_name, 'too_long' AS reason, CAST(length(text) AS INT) AS text_length
    FROM (SELECT message_id, source, flight_id, icao24, origin_country, status, origin, destination FROM {sql.DECODED_REPORTS})
         UNPIVOT (text FOR column_name IN (source, flight_id, icao24, origin_country, status, origin, destination))
    WHERE length(text) > CASE column_name WHEN 'icao24' THEN 10 WHEN 'origin_country' THEN 50
                                          WHEN 'origin' THEN 5 WHEN 'destination' THEN 5 ELSE 20 END
    UNION ALL
    SELECT message_id, column_name, 'overflow', NULL
    FROM (SELECT message_id, latitude, longitude FROM {sql.DECODED_REPORTS})
         UNPIVOT (coordinate FOR column_name IN (latitude, longitude))
    WHERE coalesce(abs(round(try_cast(CAST(coordinate AS VARCHAR) AS DECIMAL(38, 20)), 4)) >= 10000, true)
"""


def rejected_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aggregate rows that violate a dashboard table's key or column type constraints."""
    reports = decode_reports(
        read_table(spark, data_dir, "report_messages"), required_fields(METRICS)
    )
    stacked = stage(compute_stacked_metrics(reports), "figures")
    rejected = restack(
        lambda metric: refused(
            with_rejection_reason(unstack(stacked, metric), metric.table)
        )
    )
    return rejected.select(
        F.col("figure").alias("table_name"),
        "window_start",
        "dimension",
        "messages",
        "reason",
    )


REJECTED_AGGREGATES_SQL = f"""
    SELECT figure AS table_name, window_start, dimension, messages, reason
    FROM {sql.VALIDATED_AGGREGATES} WHERE reason IS NOT NULL
"""


def message_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that permissive decoding silently turns into nulls, by hour, field and cause."""
    return quality.compute_field_quality(read_table(spark, data_dir, "report_messages"))


MESSAGE_FIELD_QUALITY_SQL = " UNION ALL ".join(f"""
    SELECT {sql.window(60, "published_at")} AS hour_start, '{field}' AS field_name,
           count(*) FILTER (document IS NULL) AS unreadable,
           count(*) FILTER (NOT json_exists(document, '$.{field}')) AS absent,
           count(*) FILTER (json_type(document, '$.{field}') = 'NULL') AS sent_null,
           count(*) FILTER (json_type(document, '$.{field}') <> 'NULL' AND decoded IS NULL) AS invalid,
           count(decoded) AS usable
    FROM (SELECT *, {field.replace("timestamp", "event_time")} AS decoded FROM {sql.DECODED_REPORTS}) GROUP BY hour_start
    """ for field in WIRE_REPORT_SCHEMA.names)


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets and out-of-order reports per topic partition."""
    return quality.audit_topic_partitions(
        read_table(spark, data_dir, "report_messages")
    )


TOPIC_PARTITION_AUDIT_SQL = f"""
    SELECT topic_partition, count(*) AS messages, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
           last_offset - first_offset + 1 - count(DISTINCT topic_offset) AS missing_offsets,
           count(*) FILTER (behind > 0) AS out_of_order, count(*) FILTER (behind > 600) AS over_10_minutes,
           greatest(max(behind), 0) AS max_lag_seconds
    FROM (
        SELECT *, {sql.seconds_between("event_time", "max(event_time) OVER lower_offsets")} AS behind FROM {sql.DECODED_REPORTS}
        WINDOW lower_offsets AS (
            PARTITION BY topic_partition ORDER BY topic_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    GROUP BY topic_partition
"""


def ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history ingestion latency per hour and feed, with exact percentiles."""
    return quality.ingest_delay(read_table(spark, data_dir, "flight_history"))


INGEST_DELAY_SQL = f"""
    SELECT {sql.window(60, "ingested_at")} AS hour_start, source, count(*) AS reports,
           count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 60) AS late,
           list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_seconds,
           list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_seconds, max(delay) AS max_seconds
    FROM (SELECT *, {sql.seconds_between("event_time", "ingested_at")} AS delay FROM flight_history)
    WHERE event_time IS NOT NULL GROUP BY hour_start, source
"""


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live-feed polls and state vectors by outcome in 10-minute windows."""
    return live_feed.compute_poll_health(read_table(spark, data_dir, "feed_snapshots"))


FEED_POLL_HEALTH_SQL = f"""
    SELECT {sql.window(10, "p.observed_at")} AS window_start, count(DISTINCT snapshot_id) AS polls,
           count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed,
           count(*) FILTER (http_status < 400 AND document IS NULL) AS unreadable,
           count(*) FILTER (http_status < 400 AND document IS NOT NULL AND state_index IS NULL) AS without_states,
           count(state_index) AS vectors, count(state_index) FILTER (latitude + longitude IS NULL) AS no_position,
           count(*) FILTER ({sql.IN_REGION}) AS kept, vectors - no_position - kept AS outside_box
    FROM {sql.PARSED_SNAPSHOTS} p LEFT JOIN {sql.STATE_VECTORS} USING (snapshot_id) GROUP BY window_start
"""


def history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored reports with missing or invalid values per day, feed and fault type."""
    return quality.count_history_faults(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )


HISTORY_FAULTS_SQL = f"""
    SELECT ingested_date, source, fault, count(*) FILTER (found) AS reports, reports / count(*) AS share
    FROM (
        SELECT CAST(make_timestamp(epoch_us(ingested_at)) AS DATE) AS ingested_date, source,
               event_time IS NULL AS no_time, event_time > ingested_at AS timed_after_storage,
               ({sql.HAS_KNOWN_FLIGHT_ID}) IS NOT TRUE AS no_flight_id, regexp_matches(flight_id, '^ | $') AS padded_flight_id,
               latitude IS NULL OR longitude IS NULL AS no_position, NOT ({sql.HAS_POSITION}) AS off_the_globe,
               latitude = 0 AND longitude = 0 AS zero_position,
               latitude BETWEEN 68 AND 98 AND longitude BETWEEN 6 AND 37 AS swapped_position,
               altitude_ft NOT BETWEEN -1500 AND 60000 AS absurd_altitude_ft,
               speed_kmh NOT BETWEEN 0 AND 1500 AS absurd_speed_kmh,
               heading_deg NOT BETWEEN 0 AND 360 AS absurd_heading_deg, NOT ({sql.HAS_FLIGHT_PHASE}) AS unknown_status,
               origin NOT IN (SELECT code FROM airports) OR destination NOT IN (SELECT code FROM airports)
                   AS unlisted_airport
        FROM flight_history
    ) UNPIVOT INCLUDE NULLS (found FOR fault IN (COLUMNS(* EXCLUDE (ingested_date, source))))
    GROUP BY ingested_date, source, fault
"""


def shared_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight IDs used by several aircraft at once, which the live map shows as one flight."""
    return quality.find_shared_flight_ids(read_table(spark, data_dir, "flight_history"))


SHARED_FLIGHT_IDS_SQL = f"""
    SELECT flight_id, count(*) AS shared_minutes, min(started) AS first_minute, max(started) AS last_minute,
           max(addresses) AS max_addresses, max(routes) AS max_routes
    FROM (
        SELECT flight_id, {sql.window(1)} AS started, count(DISTINCT icao24) FILTER (icao24 <> '') AS addresses,
               count(DISTINCT (origin, destination)) FILTER (origin <> '' AND destination <> '') AS routes
        FROM flight_history WHERE flight_id IS NOT NULL AND event_time IS NOT NULL GROUP BY flight_id, started
    )
    WHERE addresses >= 2 OR routes >= 2 GROUP BY flight_id
"""


def heavy_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight IDs (mostly placeholders) that account for at least 0.5% of their feed's reports."""
    return summaries.find_frequent_flight_ids(
        read_table(spark, data_dir, "flight_history")
    )


HEAVY_FLIGHT_IDS_SQL = """
    SELECT source, flight_id, CAST(sum(count(*)) OVER (PARTITION BY source) AS BIGINT) AS source_reports,
           count(*) AS estimated_reports
    FROM flight_history WHERE source IS NOT NULL AND flight_id IS NOT NULL GROUP BY source, flight_id
    QUALIFY estimated_reports >= 0.005 * source_reports
"""
