"""Ingest, store and analyse aircraft position reports."""

from __future__ import annotations

import inspect
import os
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.live_map import (
    DETAIL_COLUMNS,
    sort_by_flight_id,
    latest_positions,
)
from skyledger.plans import jobs
from skyledger.session import build_session
from skyledger.sinks.archive import DailyArchive, LoadedFiles
from skyledger.sinks.topics import FolderTopic, KafkaTopic, Topic
from skyledger.sources.feeds import read_csv_lines, read_snapshot_files
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming.consumer import (
    SINKS,
    ConsumerSettings,
    open_sinks,
    rebuild_aggregates,
    run_consumer,
)
from skyledger.streaming.producers import start_live_feed, start_route_feed
from skyledger.streaming.runner import await_queries


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        _validate_options(options)
    except ValueError as exc:
        parser.error(str(exc))
    options.action(build_session(options.local_cores), options)


def _validate_options(options: Namespace) -> None:
    """Validate the command-line options before starting a Spark session."""
    if options.command == "run":
        if (
            options.work_dir
            and "work_dir" not in inspect.signature(jobs()[options.job]).parameters
        ):
            raise ValueError(f"{options.job} stores nothing and takes no --work-dir")
    elif options.command != "import-csv":
        sink = _load_settings(options).sink.lower()
        if options.command == "archive" and sink == "csv":
            raise ValueError(
                "archive needs the typed history, whose rows have ids; choose the sink postgres or both"
            )


def _consume(spark: SparkSession, options: Namespace) -> None:
    run_consumer(spark, _load_settings(options))


def _publish_live_feed(spark: SparkSession, options: Namespace) -> None:
    settings = _load_settings(options)
    if options.snapshot_files:
        snapshots = read_snapshot_files(spark, options.snapshot_files, streaming=True)
    else:
        snapshots = stream_table(spark, options.data_dir, "feed_snapshots")
    await_queries(
        start_live_feed(snapshots, _create_topic(spark, settings), settings.runner)
    )


def _publish_route_feed(spark: SparkSession, options: Namespace) -> None:
    settings = _load_settings(options)
    progress = stream_table(spark, options.data_dir, "route_progress")
    airports = read_table(spark, options.data_dir, "airports")
    await_queries(
        start_route_feed(
            progress, airports, _create_topic(spark, settings), settings.runner
        )
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    rebuild_aggregates(spark, _load_settings(options))


def _export_live_map(spark: SparkSession, options: Namespace) -> None:
    history = _history(spark, _load_settings(options))
    tiebreak_columns = ["id"] if "id" in history.columns else DETAIL_COLUMNS
    _write_or_show(
        sort_by_flight_id(latest_positions(history, tiebreak_columns)), options.save_to
    )


def _archive(spark: SparkSession, options: Namespace) -> None:
    DailyArchive(spark, options.to).write(
        _history(spark, _load_settings(options)), options.day
    )


def _import_csv(spark: SparkSession, options: Namespace) -> None:
    LoadedFiles(spark, options.to).load(read_csv_lines(spark, options.csv_dir))


def _run_job(spark: SparkSession, options: Namespace) -> None:
    job_kwargs = {"work_dir": options.work_dir} if options.work_dir else {}
    _write_or_show(
        jobs()[options.job](spark, options.data_dir, **job_kwargs), options.save_to
    )


def _load_settings(options: Namespace) -> ConsumerSettings:
    overrides = {
        field.name: getattr(options, field.name)
        for field in fields(ConsumerSettings)
        if field.name in options
    }
    return ConsumerSettings.from_environment(os.environ, **overrides)


def _history(spark: SparkSession, settings: ConsumerSettings) -> DataFrame:
    """Read the consumer's history from the typed table if configured, otherwise from the CSV directory."""
    sink = open_sinks(spark, settings)[-1]
    sink.prepare(history=True, figures=())
    return sink.read_history()


def _create_topic(spark: SparkSession, settings: ConsumerSettings) -> Topic:
    if settings.messages_path:
        return FolderTopic(spark, settings.messages_path)
    return KafkaTopic(settings.brokers, settings.topic)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    config_args = ArgumentParser(add_help=False, argument_default=SUPPRESS)
    config_args.add_argument(
        "--messages-path", help="a folder of message records to use instead of a broker"
    )
    config_args.add_argument("--brokers", help="overrides KAFKA_BROKER")
    config_args.add_argument("--topic", help="overrides KAFKA_TOPIC")
    config_args.add_argument("--output-dir", help="overrides OUTPUT_DIR")
    config_args.add_argument("--checkpoint-dir", help="overrides CHECKPOINT_DIR")
    config_args.add_argument("--sink", help=f"{', '.join(SINKS)}; overrides SINK")
    config_args.add_argument(
        "--database",
        help="a JDBC URL or a catalog database; overrides PG_HOST, PG_PORT, PG_DB",
    )
    config_args.add_argument("--trigger-interval", help="overrides TRIGGER_INTERVAL")
    config_args.add_argument(
        "--once",
        dest="trigger_interval",
        action="store_const",
        const=None,
        help="take what is there, then end",
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--save-to",
        help="write the result to this new Parquet folder instead of showing its top",
    )

    parser = ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of where spark-submit says",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, help_text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "consume",
        _consume,
        "store the history and keep the three figures current",
        config_args,
    )
    live_parser = add_command(
        "publish-live",
        _publish_live_feed,
        "publish reports from live-feed snapshots",
        config_args,
    )
    source_group = live_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="the folder that holds the table feed_snapshots"
    )
    source_group.add_argument(
        "--snapshot-files", help="a folder with one saved answer of the feed per file"
    )
    routes_parser = add_command(
        "publish-routes",
        _publish_route_feed,
        "publish reports from route progress readings",
        config_args,
    )
    routes_parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder that holds route_progress and airports",
    )
    add_command(
        "backfill",
        _backfill,
        "rebuild the three figures from the consumer's history",
        config_args,
    )
    add_command(
        "live-map",
        _export_live_map,
        "each flight's newest row in the consumer's history",
        config_args,
        output_args,
    )
    archive_parser = add_command(
        "archive",
        _archive,
        "compact the consumer's history into one folder per event day",
        config_args,
    )
    archive_parser.add_argument(
        "--to",
        required=True,
        help="the archive; the days that are written replace those in it",
    )
    archive_parser.add_argument(
        "--day",
        action="append",
        type=date.fromisoformat,
        help="write only this UTC day; repeatable",
    )
    import_parser = add_command(
        "import-csv",
        _import_csv,
        "load CSV history files into a typed table, each file once",
    )
    import_parser.add_argument(
        "--csv-dir", required=True, help="the folder that holds the files"
    )
    import_parser.add_argument(
        "--to", required=True, help="the folder of the typed table"
    )
    run_parser = add_command(
        "run", _run_job, "run one job over the input tables", output_args
    )
    run_parser.add_argument(
        "job", choices=list(jobs()), metavar="job", help="see the command jobs"
    )
    run_parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--work-dir",
        help="where a job that writes keeps its outputs; reuse it to resume",
    )
    subparsers.add_parser("jobs", help="list the jobs")
    return parser
