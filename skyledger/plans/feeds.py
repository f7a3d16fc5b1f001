"""Jobs that publish feeds as messages and decode messages into reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import live_feed, live_map, routes, wire
from skyledger.plans import sql_parts as sql
from skyledger.plans.routes import ROUTE_REPORTS_SQL
from skyledger.schemas import REPORT_COLUMNS
from skyledger.sinks.merging import CompactingBatchFolder
from skyledger.sinks.topics import FolderTopic
from skyledger.sources.tables import read_table, stream_parquet, stream_table
from skyledger.streaming.producers import LIVE_RECORD_SCHEMA, start_live_feed
from skyledger.streaming.runner import Runner, await_queries
from skyledger.workspace import make_unique_path


def decode_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored message into a typed report with its message ID. Malformed input never fails the job."""
    return wire.decode_reports(
        read_table(spark, data_dir, "report_messages").select("message_id", "value")
    )


DECODE_REPORTS_SQL = f"SELECT * EXCLUDE (topic_partition, topic_offset, published_at, document) FROM {sql.DECODED_REPORTS}"


def encode_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish the history so another consumer can replay it, and return the published messages."""
    base_dir = work_dir or make_unique_path(spark, "republish")
    topic = FolderTopic(spark, f"{base_dir}/topic")
    messages = wire.encode_reports(
        stream_table(spark, data_dir, "flight_history"), carry=["id", "timestamp"]
    )
    await_queries(
        Runner(f"{base_dir}/checkpoints").for_each_batch(
            "history", messages, topic.publish
        )
    )
    published = topic.read(messages.schema)
    return published.select(
        "id", F.col("timestamp").alias("timestamp_text"), F.col("value").cast("string")
    )


def explode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw snapshots into one typed row per state vector, keeping the feed's original units."""
    return live_feed.explode_states(read_table(spark, data_dir, "feed_snapshots"))


EXPLODE_STATES_SQL = f"SELECT * FROM {sql.STATE_VECTORS}"


def feed_publish_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the live-feed producer on the raw snapshots and return the published messages as decoded reports."""
    topic, _ = _publish_live_feed(
        spark, data_dir, work_dir or make_unique_path(spark, "live-feed")
    )
    reports = wire.decode_reports(topic.read(LIVE_RECORD_SCHEMA))
    return reports.select(*REPORT_COLUMNS).drop("origin", "destination")


def _round_half_even(expr: str) -> str:
    return (
        f"if(abs({expr} - trunc({expr})) = 0.5, 2 * round({expr} * 0.5), round({expr}))"
    )


_LIVE_REPORTS = rf"""(
    SELECT snapshot_id, state_index, 'opensky' AS source,
           regexp_replace(coalesce(nullif(callsign, ''), nullif(icao24, ''), 'UNKNOWN'),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS flight_id,
           icao24, origin_country, observed_at AS event_time,
           {_round_half_even("CAST(CAST(latitude AS VARCHAR) AS DECIMAL(24, 18)) * 10000")} / 1e4 AS latitude,
           {_round_half_even("CAST(CAST(longitude AS VARCHAR) AS DECIMAL(24, 18)) * 10000")} / 1e4 AS longitude,
           try_cast({_round_half_even("(coalesce(altitude_m, 0) * 3.28084)")} AS INT) AS altitude_ft,
           try_cast({_round_half_even("(coalesce(speed_ms, 0) * 3.6)")} AS INT) AS speed_kmh,
           try_cast({_round_half_even("coalesce(heading, 0)")} AS INT) AS heading_deg, 'en_route' AS status,
           CAST(NULL AS VARCHAR) AS origin, CAST(NULL AS VARCHAR) AS destination
    FROM (SELECT * FROM {sql.STATE_VECTORS} WHERE {sql.IN_REGION})
)"""

FEED_PUBLISH_REPORTS_SQL = f"SELECT * EXCLUDE (snapshot_id, state_index, origin, destination) FROM {_LIVE_REPORTS}"


def feed_to_live_map(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the live pipeline end to end: publish snapshots, ingest them into history, and return each flight's latest row.

    Ties on event time are broken by position in the feed, which is passed as metadata with each message.
    """
    base_dir = work_dir or make_unique_path(spark, "live-path")
    topic, runner = _publish_live_feed(spark, data_dir, base_dir)
    reports = wire.decode_reports(
        stream_parquet(spark, topic.path, LIVE_RECORD_SCHEMA)
    ).drop("timestamp")
    history_sink = CompactingBatchFolder(
        spark, f"{base_dir}/flight_events", reports.schema
    )
    await_queries(runner.for_each_batch("flight_events", reports, history_sink.append))
    return live_map.latest_positions(
        history_sink.read(), tiebreak=live_feed.FEED_POSITION_COLUMNS
    )


FEED_TO_LIVE_MAP_SQL = f"""
    SELECT {sql.MAP_COLUMNS} FROM {_LIVE_REPORTS}
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC, snapshot_id DESC, state_index DESC) = 1
"""


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the live-feed and route-feed reports; ``source`` identifies each row's feed."""
    return wire.merge_feeds(
        live_feed.extract_live_reports(read_table(spark, data_dir, "feed_snapshots")),
        routes.route_reports(
            read_table(spark, data_dir, "route_progress"),
            read_table(spark, data_dir, "airports"),
        ),
    )


MERGE_FEEDS_SQL = f"SELECT {sql.REPORT} FROM {_LIVE_REPORTS} UNION ALL SELECT {sql.REPORT} FROM ({ROUTE_REPORTS_SQL})"


def _publish_live_feed(
    spark: SparkSession, data_dir: str, base_dir: str
) -> tuple[FolderTopic, Runner]:
    topic = FolderTopic(spark, f"{base_dir}/topic")
    runner = Runner(f"{base_dir}/checkpoints")
    await_queries(
        start_live_feed(stream_table(spark, data_dir, "feed_snapshots"), topic, runner)
    )
    return topic, runner
