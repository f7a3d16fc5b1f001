"""Tests for message decoding and encoding, using synthetic and deliberately malformed messages."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.operators.wire import decode_reports, encode_reports, merge_feeds
from skyledger.plans import feeds
from skyledger.schemas import (
    DOUBLE,
    INT,
    REPORT_SCHEMA,
    REPORT_COLUMNS,
    TEXT,
    TIME,
    WIRE_REPORT_SCHEMA,
)
from skyledger.sinks.folders import CSV, BatchFolder
from tests.building import at, frame, message, collect_sorted_rows, stored
from tests.comparing import assert_same_rows

_STRATEGIES_BY_TYPE = {
    TEXT: st.text(max_size=8) | st.text(' ,"\\\n\r\t#N', max_size=5),
    INT: st.integers(-(2**31), 2**31 - 1),
    DOUBLE: st.floats(-1e30, 1e30),
    TIME: st.datetimes(datetime(1900, 1, 1), timezones=st.just(UTC)),
}
REPORTS_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {
            field.name: st.none() | _STRATEGIES_BY_TYPE[field.dataType]
            for field in REPORT_SCHEMA
        }
    ),
    min_size=20,
).map(lambda rows: pa.Table.from_pylist(rows, to_arrow_schema(REPORT_SCHEMA)))


def decode_non_null_fields(spark, *payloads: bytes | None) -> list[dict]:
    """Decode each payload and return the non-null fields of its report."""
    messages = frame(
        spark, "report_messages", [{"value": payload} for payload in payloads]
    ).select("message_id", "value")
    reports = (
        decode_reports(messages)
        .orderBy("message_id")
        .drop("message_id")
        .toArrow()
        .to_pylist()
    )
    return [
        {name: value for name, value in report.items() if value is not None}
        for report in reports
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    invalid_fields = [
        b'"latitude": "12.5"',
        b'"speed_kmh": 700.0',
        b'"altitude_ft": 2147483648',
        b'"STATUS": "x"',
        b'"x": 1',
    ]
    payloads = [
        b'{"origin": "AAA", %b, "destination": "BBB"}' % field
        for field in invalid_fields
    ]
    assert decode_non_null_fields(spark, *payloads) == [
        {"origin": "AAA", "destination": "BBB"}
    ] * len(invalid_fields)


def test_number_in_string_field_is_cast_to_string(spark):
    assert decode_non_null_fields(spark, b'{"flight_id": 4711, "latitude": 12}') == [
        {"flight_id": "4711", "latitude": 12.0}
    ]


def test_payload_other_than_single_json_object_decodes_to_nulls(spark):
    valid = b'{"flight_id": "AI101"}'
    malformed = [
        None,
        b"",
        b"null",
        b"plain text",
        b"\xff\xfe",
        valid[:-1],
        b"[%b]" % valid,
        valid + b"x",
        valid + valid,
    ]
    malformed += [
        valid + b"}",
        valid + b', "status": "x"',
        valid.replace(b'"', b"'"),
        valid.replace(b"101", b"\xc3("),
    ]
    malformed += [
        valid + suffix
        for suffix in (b'],"x":[', b' ],"closed":true}', b'],"entries":[' + valid)
    ]
    assert decode_non_null_fields(spark, b'{"extra": [{"a": 1}], "origin": "}]"}') == [
        {"origin": "}]"}
    ]
    assert decode_non_null_fields(spark, *malformed) == [{}] * len(malformed)


def test_timestamps_are_parsed_as_utc_instants(spark):
    expected = {
        "2025-03-05T01:00:00.000001+00:00": at(hours=1, microseconds=1),
        "2025-03-05T06:30:00+05:30": at(hours=1),
        "2025-03-05T01:00:00.5Z": at(hours=1, milliseconds=500),
        "2025-03-05T01:00:00": at(hours=1),
        "2025-03-05T01:00Z": at(hours=1),
        "20250305T010000Z": at(hours=1),
        "20250305T010000.5": at(hours=1, milliseconds=500),
        "20250305T063000+0530": at(hours=1),
        "2025-02-30T01:00:00Z": None,
        "2025": None,
        "01:00:00": None,
        "": None,
    }
    messages = frame(
        spark, "report_messages", [message(1, timestamp=text) for text in expected]
    )
    assert (
        dict(collect_sorted_rows(decode_reports(messages), "timestamp", "event_time"))
        == expected
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(REPORTS_STRATEGY)
def test_encode_decode_round_trip(spark, reports):
    messages = encode_reports(spark.createDataFrame(reports, REPORT_SCHEMA))
    assert_same_rows(decode_reports(messages).select(*REPORT_COLUMNS), reports)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(REPORTS_STRATEGY)
def test_csv_history_round_trip(spark, tmp_path_factory, reports):
    history = BatchFolder(
        spark, str(tmp_path_factory.mktemp("csv")), REPORT_SCHEMA, CSV
    )
    history.append(spark.createDataFrame(reports, REPORT_SCHEMA), "only")
    assert_same_rows(history.read(), reports)


def test_republished_messages_match_stored_history(spark, awkward_dir):
    published = {
        row.id: row for row in feeds.encode_reports(spark, awkward_dir).collect()
    }
    history = stored(awkward_dir, "flight_history").to_pylist()
    assert len(published) == len(history)
    for row in history:
        row["timestamp"] = row["event_time"] and row["event_time"].isoformat(
            timespec="microseconds"
        )
        row |= {
            name: float(row[name])
            for name in ("latitude", "longitude")
            if row[name] is not None
        }
        assert published[row["id"]].timestamp_text == row["timestamp"]
        assert json.loads(published[row["id"]].value) == {
            name: row[name] for name in WIRE_REPORT_SCHEMA.names
        }


def test_merge_feeds_unions_by_column_name(spark):
    opensky_df = spark.createDataFrame(
        [("AI101", "opensky")], "flight_id string, source string"
    )
    simulator_df = spark.createDataFrame(
        [("simulator", "AAA", "AI101")],
        "source string, origin string, flight_id string",
    )
    merged_df = merge_feeds(opensky_df, simulator_df, opensky_df)
    assert collect_sorted_rows(merged_df) == [("opensky", "AI101", None)] * 2 + [
        ("simulator", "AI101", "AAA")
    ]
