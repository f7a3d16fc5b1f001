"""End-to-end tests of the CLI commands, chained as they would be in a deployment."""

from __future__ import annotations

import json
from uuid import uuid4

import pytest

from skyledger.cli import main
from skyledger.plans import jobs
from skyledger.sinks.archive import LoadedFiles
from skyledger.sources.tables import table_path
from tests.building import at, write_input_file, message, collect_sorted_rows, stored
from tests.comparing import assert_same_rows


def test_both_feeds_populate_aggregates_and_live_map(spark, tmp_path, monkeypatch):
    # The snapshot and the flight are synthetic test data.
    (tmp_path / "polls").mkdir()
    (tmp_path / "polls" / "1.json").write_text(
        json.dumps({"states": [["abc001", "QZ1", "", 0, 0, 80, 20]]}, indent=1)
    )
    write_input_file(
        tmp_path, "airports", [{"code": "AAA", "latitude": 20.0, "longitude": 80.0}]
    )
    write_input_file(
        tmp_path,
        "route_progress",
        [{"flight_id": "AI101", "origin": "AAA", "fraction": 0.1, "reported_at": at()}],
    )
    monkeypatch.setenv("OUTPUT_DIR", str(tmp_path / "output"))
    monkeypatch.setenv("CHECKPOINT_DIR", str(tmp_path / "checkpoints"))
    for command in (
        ["publish-live", "--snapshot-files", str(tmp_path / "polls")],
        ["publish-routes", "--data-dir", str(tmp_path)],
        ["consume"],
        ["backfill"],
        ["live-map", "--save-to", str(tmp_path / "map")],
    ):
        main(
            [
                *command,
                "--messages-path",
                str(tmp_path / "topic"),
                "--sink",
                "csv",
                "--once",
            ]
        )

    map_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "map")), "flight_id", "source"
    )
    assert map_rows == [("AI101", "simulator"), ("QZ1", "opensky")]
    counts = spark.read.csv(str(tmp_path / "output" / "live_counts"), header=True)
    assert collect_sorted_rows(counts, "status", "flight_count") == [
        ("climbing", "1"),
        ("en_route", "1"),
    ]


def test_jobs_can_read_archived_history(spark, tmp_path):
    messages = [
        message(day, at(days=day), flight_id="AI101", latitude=20, longitude=80)
        for day in range(3)
    ]
    write_input_file(tmp_path, "report_messages", messages)
    common_args = [
        *("--sink", "postgres", "--database", f"db_{uuid4().hex}", "--once"),
        *("--messages-path", table_path(str(tmp_path), "report_messages")),
        *(
            "--output-dir",
            str(tmp_path / "output"),
            "--checkpoint-dir",
            str(tmp_path / "checkpoints"),
        ),
    ]
    main(["consume", *common_args])
    day_args = ["--day", "2025-03-05", "--day", "2025-03-06"]
    main(
        [
            "archive",
            "--to",
            table_path(str(tmp_path), "flight_history"),
            *day_args,
            *common_args,
        ]
    )
    assert collect_sorted_rows(
        jobs()["reports_within_box"](spark, str(tmp_path)), "id"
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        jobs()["latest_positions"](spark, str(tmp_path)), "event_time"
    ) == [(at(days=1),)]


def test_import_csv_is_idempotent_and_matches_load_csv_history(
    spark, awkward_dir, tmp_path
):
    for file in stored(awkward_dir, "history_files").to_pylist():
        (tmp_path / file["file_name"]).write_text(file["content"], encoding="utf-8")
    for _ in range(2):
        main(
            ["import-csv", "--csv-dir", str(tmp_path), "--to", str(tmp_path / "loaded")]
        )
    imported = LoadedFiles(spark, str(tmp_path / "loaded")).reports()
    assert_same_rows(
        imported.drop("file_name"),
        jobs()["load_csv_history"](spark, awkward_dir).drop("file_name"),
    )


def test_run_command_prints_job_result(spark, small_dir, capsys):
    main(["run", "busiest_origins", "--data-dir", small_dir])
    assert "departures" in capsys.readouterr().out


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == jobs().keys()


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["consume", "--sink", "parquet"], "unknown sink"),
        (["archive", "--sink", "csv", "--to", "archive"], "typed history"),
        (["run", "no_such_job", "--data-dir", "tables"], "invalid choice"),
        (
            ["run", "busiest_origins", "--data-dir", "tables", "--work-dir", "work"],
            "stores nothing",
        ),
    ],
)
def test_invalid_arguments_fail_fast(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
