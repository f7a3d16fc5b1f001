"""Producers that convert each feed's raw input into JSON position reports and publish them to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from skyledger.functions.reports import MONITORED_REGION, BoundingBox
from skyledger.operators.live_feed import FEED_POSITION_COLUMNS, extract_live_reports
from skyledger.operators.routes import route_reports
from skyledger.operators.wire import encode_reports
from skyledger.schemas import INT, LONG, build_schema
from skyledger.sinks.topics import Topic
from skyledger.streaming.runner import Runner

# Schemas for feeds written to a directory: the message payload plus its position in the source feed.
LIVE_RECORD_SCHEMA = build_schema(snapshot_id=LONG, state_index=INT, value=BinaryType())
ROUTE_RECORD_SCHEMA = build_schema(progress_id=LONG, value=BinaryType())


def start_live_feed(
    snapshots: DataFrame,
    topic: Topic,
    runner: Runner,
    region: BoundingBox = MONITORED_REGION,
) -> StreamingQuery:
    """Publish an 11-field report for every state vector inside ``region``."""
    messages = encode_reports(
        extract_live_reports(snapshots, region), carry=FEED_POSITION_COLUMNS
    )
    return runner.for_each_batch("live_feed", messages, topic.publish)


def start_route_feed(
    progress: DataFrame, airports: DataFrame, topic: Topic, runner: Runner
) -> StreamingQuery:
    """Publish a 13-field report for every progress reading of an active flight."""
    messages = encode_reports(route_reports(progress, airports), carry=["progress_id"])
    return runner.for_each_batch("route_feed", messages, topic.publish)
