"""Generate a small synthetic version of every input table, dense with edge cases.

Values are sampled from short lists, so ties, duplicates and boundary values are frequent. One
flight is a hot key with a third of the rows, some of them duplicates of a single report. The
malformed JSON and CSV are intentional.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from skyledger.schemas import REPORT_COLUMNS
from tests.building import at, write_input_file

AIRPORTS = {
    "AAA": (20.0, 80.0),
    "AAB": (20.0, 80.0),
    "BBB": (20.5, 80.5),
    "CCC": (37.0, 98.0),
    "OPP": (-20.0, -100.0),
    "EAS": (-10.0, 179.99),
    "WES": (-10.1, -179.95),
    "POL": (89.99, 10.0),
}
COORDINATES = [
    *AIRPORTS.values(),
    (6.0, 68.0),
    (0.0, 0.0),
    (-10.0, 180.0),
    (-10.0, -179.99),
    (90.0, 0.0),
    (95.0, 80.0),
]
BOUNDING_BOXES = [
    (6.0, 68.0, 20.0, 80.0),
    (20.0, 80.0, 37.0, 98.0),
    (-20.0, 179.0, 0.0, -179.0),
    (-30.0, 80.4, 30.0, 80.1),
    (-200.0, -400.0, 200.0, 400.0),
    (0.0, 0.0, 0.0, 0.0),
    (30.0, 70.0, 10.0, 90.0),
    (10.0, None, 30.0, 90.0),
]
FLIGHT_IDS = ["HOT1"] * 5 + [
    "AI101",
    "AIC202",
    "ai101",
    " AI101",
    "🛩Z7",
    "X",
    "UNKNOWN",
    "",
    None,
]
AIRPORT_CODES = [*AIRPORTS, "AAA", "BBB", "aaa", "", "TOOLONG", None]
STATUSES = ["climbing", "en_route", "descending"] * 3 + ["EN_ROUTE", "", "s" * 21, None]
COUNTRIES = ["Veldoria", 'Free "State"', "Drevnor, Republic of", " padded ", "", None]
REPORT_GAP_SECONDS = [
    0,
    0,
    1e-6,
    10,
    30,
    30,
    30,
    60,
    60,
    60,
    60,
    180,
    300,
    300.000001,
    600,
    600.000001,
    1800,
    1800.000001,
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    history = _generate_reports(rng, 1500)
    published = _generate_reports(rng, 700)
    delays = [-5, 0, 1.5, 3, 60, 60.000001, 4000]
    tables = {
        "airports": [
            {"code": code, "latitude": lat, "longitude": lon}
            for code, (lat, lon) in AIRPORTS.items()
        ],
        "watch_boxes": [
            dict(zip(("lat_min", "lon_min", "lat_max", "lon_max"), box))
            for box in BOUNDING_BOXES
        ],
        "flight_history": [
            {**r, "ingested_at": _add_random_offset(rng, r["event_time"], delays)}
            for r in history
        ],
        "report_messages": [_generate_message(rng, report) for report in published],
        "feed_snapshots": [_snapshot(rng) for _ in range(60)],
        "history_files": [_generate_csv_file(rng, i, history) for i in range(20)],
        "flight_routes": [
            _generate_flight_plan(rng, report)
            for report in rng.sample(history + published, 150)
        ],
        "route_progress": rng.choices(
            [_generate_progress_record(rng, i) for i in range(200)], k=260
        ),
    }
    for name, rows in tables.items():
        write_input_file(data_dir, name, rows)


def _generate_reports(rng: random.Random, count: int) -> list[dict]:
    """Generate position reports, carrying most values forward from each flight's previous report."""
    choices = {
        "source": ["opensky", "opensky", "simulator", "Opensky", None],
        "icao24": ["hot001"] * 3
        + ["abc001", "abc002", "AI101", "elevenchars", "", None],
        "origin_country": COUNTRIES,
        "altitude_ft": [
            0,
            0,
            499,
            1000,
            1999,
            2000,
            4999,
            5000,
            36000,
            36000,
            -1200,
            None,
        ],
        "speed_kmh": [0, 30, 99, 100, 101, 800, 800, 801, -1, 2_000_000, None],
        "status": STATUSES,
        "origin": AIRPORT_CODES,
        "destination": AIRPORT_CODES,
    }
    latest_by_flight, reports = {}, []
    for _ in range(count):
        flight_id = rng.choice(FLIGHT_IDS)
        start_time = (
            datetime(1969, 12, 31, 23, tzinfo=UTC) if flight_id == "X" else at(hours=22)
        )
        report = dict(
            latest_by_flight.get(flight_id)
            or {"flight_id": flight_id, "event_time": start_time, "heading_deg": 0}
        )
        report["event_time"] += timedelta(seconds=rng.choice(REPORT_GAP_SECONDS))
        new_heading = report["heading_deg"] + rng.choice([0, 90, 90, 90, 180])
        report["heading_deg"] = new_heading % 360 or rng.choice([0, 360])
        for name, values in choices.items():
            if name not in report or rng.random() < 0.2:
                report[name] = rng.choice(values)
        if "latitude" not in report or rng.random() < 0.3:
            report["latitude"], report["longitude"] = rng.choice(COORDINATES)
        elif rng.random() < 0.4:
            report["latitude"] = round(
                report["latitude"] + rng.choice([-0.02, 0.02, -0.001]), 4
            )
        latest_by_flight[flight_id] = {
            **report,
            "event_time": report["event_time"].replace(microsecond=0),
        }
        reports.append(
            {
                name: None if rng.random() < 0.02 else value
                for name, value in report.items()
            }
        )
    hot_key_report = next(
        r for r in reports[count // 2 :] if r["flight_id"] == "HOT1" and r["event_time"]
    )
    reports += [
        {**hot_key_report, "latitude": 20.0, "longitude": 80.0, "status": "en_route"}
    ] * (count // 8)
    reports += [dict.fromkeys(REPORT_COLUMNS)] * 3
    rng.shuffle(reports)
    return reports


def _add_random_offset(
    rng: random.Random, timestamp: datetime | None, offset_seconds: list[float]
) -> datetime:
    return (timestamp or at(hours=23)) + timedelta(seconds=rng.choice(offset_seconds))


def _format_random_timestamp(
    rng: random.Random, timestamp: datetime | None
) -> str | None:
    if timestamp is None:
        return rng.choice([None, "", "n/a", "2025", "2025-02-30T01:00:00+00:00"])
    non_utc_timestamp = timestamp.astimezone(timezone(timedelta(hours=5, minutes=45)))
    return rng.choice(
        [timestamp, timestamp, non_utc_timestamp, timestamp.replace(tzinfo=None)]
    ).isoformat()


def _generate_message(rng: random.Random, report: dict) -> dict:
    fields = {
        **report,
        "timestamp": _format_random_timestamp(rng, report["event_time"]),
    }
    del fields["event_time"]
    edge_case_overrides = [
        {"latitude": 9999.99995},
        {"latitude": 9999.99994, "longitude": -1e30},
        {"longitude": "80.5"},
        {"speed_kmh": 700.0},
        {"altitude_ft": 2**31},
        {"flight_id": 4711},
        {"STATUS": "climbing", "extra": {"status": "nested"}},
    ]
    if rng.random() < 0.1:
        fields |= rng.choice(edge_case_overrides)
        del fields[rng.choice(["origin", "source", "heading_deg"])]
    payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
    if rng.random() < 0.06:
        payload = rng.choice(
            [
                None,
                b"",
                b"{}",
                b"null",
                b"42",
                b"\xc3(",
                payload[:40],
                b"[%b]" % payload,
                payload + payload,
            ]
        )
    return {
        "topic_partition": rng.randrange(3),
        "topic_offset": rng.randrange(400),
        "published_at": _add_random_offset(
            rng, report["event_time"], [0] * 6 + [1, 600, 600.000001, -600, -601, 7200]
        ),
        "value": payload,
    }


def _snapshot(rng: random.Random) -> dict:
    def generate_state_vector() -> list | None:
        latitude, longitude = rng.choice(
            [
                *COORDINATES,
                (20.00005, 80.00015),
                (5.99999, 70),
                ("20.5", 80),
                (None, 80),
            ]
        )
        identifiers = (
            rng.choice(["abc001", "", None]),
            rng.choice(["AI101  ", " QZ1\t", "   ", "", None]),
        )
        measurements = [
            rng.choice([0, 1.25, 2.5, 3.75, 359.6, -38.1, 1e12, "n/a", True, None])
            for _ in range(4)
        ]
        full_vector = [
            *identifiers,
            rng.choice(COUNTRIES),
            0,
            0,
            longitude,
            latitude,
            *measurements,
        ]
        return rng.choice(
            [full_vector] * 8 + [full_vector[:7], full_vector[:2], [], None]
        )

    body = json.dumps(
        {
            "time": 1,
            "states": [generate_state_vector() for _ in range(rng.randrange(12))],
        }
    )
    return {
        "observed_at": at(minutes=5 * rng.randrange(6)),
        "http_status": rng.choice([200] * 6 + [399, 400, None]),
        "body": rng.choice(
            [body] * 12
            + [
                body[:-1],
                "<html>",
                "[]",
                "{}",
                '{"states": null}',
                '{"states": 5}',
                None,
            ]
        ),
    }


def _generate_csv_file(
    rng: random.Random, file_index: int, reports: list[dict]
) -> dict:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"{}"'.format(text.replace('"', '\\"'))
            if value == "" or "," in text or '"' in text
            else text
        )

    def generate_line(report: dict) -> str:
        values = {
            **report,
            "event_time": _format_random_timestamp(rng, report["event_time"]),
        }
        if rng.random() < 0.05:
            values["altitude_ft"] = rng.choice(["high", 1.5, 2**31])
        line = ",".join(format_field(values[name]) for name in REPORT_COLUMNS)
        truncated_line = line.rpartition(",")[0]
        return rng.choice(
            [line] * 15
            + [
                "",
                f"{line},extra",
                f"{line},",
                truncated_line,
                f'{truncated_line},"open',
            ]
        )

    lines = [
        ",".join(REPORT_COLUMNS),
        *map(generate_line, rng.sample(reports, rng.choice([0, 30, 30]))),
    ]
    content = "".join(f"{text}\n" for text in lines) if file_index else ""
    return {
        "file_name": f"events-{file_index}.csv",
        "written_at": at(),
        "content": content,
    }


def _generate_flight_plan(rng: random.Random, report: dict) -> dict:
    planned_at = _add_random_offset(
        rng, report["event_time"], [0, -300, 1800, 1800.000001, -21600, -21600.000001]
    )
    return {
        **{name: report[name] for name in ("flight_id", "origin", "destination")},
        "step": rng.choice(
            [
                0.05,
                0.1,
                0.25,
                1 / 3,
                0.9999,
                1.0,
                1.5,
                0.0,
                -0.01,
                math.nan,
                math.inf,
                None,
            ]
        ),
        "planned_at": None if rng.random() < 0.05 else planned_at,
    }


def _generate_progress_record(rng: random.Random, progress_id: int) -> dict:
    return {
        "progress_id": progress_id,
        "route_id": rng.choice([None, *range(120, 170)]),
        "flight_id": rng.choice([*FLIGHT_IDS, "ØZ117"]),
        "origin": rng.choice(AIRPORT_CODES),
        "destination": rng.choice(AIRPORT_CODES),
        "fraction": rng.choice(
            [
                0.0,
                0.1,
                0.15,
                0.37,
                0.85,
                0.9,
                1.0,
                1.25,
                -0.02,
                math.nan,
                math.inf,
                None,
            ]
        ),
        "cruise_ft": rng.choice([34000, None]),
        "reported_at": rng.choice([at(), at(microseconds=1), at(minutes=1), None]),
        "speed_kmh": 800,
        "heading_deg": 360,
        "origin_country": rng.choice(COUNTRIES),
    }
