"""Jobs that backfill, merge, deduplicate, load and archive stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.csv_lines import extract_data_lines
from skyledger.operators.figures import (
    AIRLINE_PERF,
    AIRPORT_TRAFFIC,
    LIVE_COUNTS,
    Metric,
)
from skyledger.operators.quality import deduplicate_reports
from skyledger.operators.wire import decode_reports
from skyledger.plans import sql_parts as sql
from skyledger.sinks.airline_figures import AirlineAggregates
from skyledger.sinks.archive import DailyArchive, LoadedFiles
from skyledger.sinks.outputs import CsvSink, backfill
from skyledger.sinks.versioned import SnapshotTable
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming.runner import Runner, await_queries
from skyledger.workspace import make_unique_path


def backfill_live_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored per-minute status counts from the history, e.g. after losing a checkpoint."""
    return _backfill(spark, data_dir, work_dir, LIVE_COUNTS)


BACKFILL_LIVE_COUNTS_SQL = sql.live_counts("flight_history")


def backfill_airline_perf(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored two-minute airline metrics from the history."""
    return _backfill(spark, data_dir, work_dir, AIRLINE_PERF)


BACKFILL_AIRLINE_PERF_SQL = sql.airline_perf("flight_history")


def backfill_airport_traffic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored per-minute origin airport counts from the history."""
    return _backfill(spark, data_dir, work_dir, AIRPORT_TRAFFIC)


BACKFILL_AIRPORT_TRAFFIC_SQL = sql.airport_traffic("flight_history")


def merge_airline_perf(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store airline metrics from the history, then incrementally merge unconsumed messages without rescanning it."""
    base_dir = work_dir or make_unique_path(spark, "merge")
    aggregates = AirlineAggregates(spark, f"{base_dir}/airline_totals")
    runner = Runner(f"{base_dir}/checkpoints")
    new_reports = decode_reports(
        stream_table(spark, data_dir, "report_messages"), AIRLINE_PERF.fields
    )
    for query_name, reports in (
        "history",
        stream_table(spark, data_dir, "flight_history"),
    ), ("messages", new_reports):
        await_queries(
            runner.for_each_batch(
                query_name,
                reports.select("event_time", *AIRLINE_PERF.fields),
                aggregates.merge,
            )
        )
    return aggregates.read()


MERGE_AIRLINE_PERF_SQL = sql.airline_perf(
    f"(SELECT {sql.REPORT} FROM flight_history UNION ALL SELECT {sql.REPORT} FROM {sql.DECODED_REPORTS})"
)


def dedup_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the history to a new table, removing duplicates caused by replays and resends."""
    deduplicated_reports = deduplicate_reports(
        read_table(spark, data_dir, "flight_history")
    )
    output_table = SnapshotTable(
        spark,
        f"{work_dir or make_unique_path(spark, 'dedup')}/cleaned_history",
        deduplicated_reports.schema,
    )
    output_table.replace(deduplicated_reports, "rebuilt")
    return output_table.read()


DEDUP_HISTORY_SQL = f"""
    SELECT *, count(*) OVER copies AS copies FROM flight_history
    WINDOW copies AS (PARTITION BY {sql.REPORT}) QUALIFY id = min(id) OVER copies
"""


def archive_history_by_day(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the history into an archive of daily partitions that can be overwritten individually; return its manifest."""
    archive = DailyArchive(
        spark, f"{work_dir or make_unique_path(spark, 'archive')}/archive"
    )
    archive.write(read_table(spark, data_dir, "flight_history"))
    return archive.manifest()


ARCHIVE_HISTORY_BY_DAY_SQL = f"""
    SELECT {sql.EVENT_DATE} AS event_date, source, count(*) AS reports, count(DISTINCT flight_id) AS flights,
           min(id) AS min_id, max(id) AS max_id, min(event_time) AS first_time, max(event_time) AS last_time
    FROM flight_history GROUP BY event_date, source
"""


def load_csv_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each CSV history file once into a typed table, quarantining malformed lines."""
    loaded_files = LoadedFiles(
        spark, f"{work_dir or make_unique_path(spark, 'csv-load')}/loaded_files"
    )
    loaded_files.load(extract_data_lines(read_table(spark, data_dir, "history_files")))
    return loaded_files.reports()


_CSV_FIELD_PATTERN = r'("(?:[^"\\]|\\.)*"|[^,"][^,]*|),'

LOAD_CSV_HISTORY_SQL = rf"""
    SELECT * EXCLUDE (f)
    FROM (
        SELECT file_name, f, f[1] AS source, f[2] AS flight_id, f[3] AS icao24, f[4] AS origin_country,
               {sql.instant("f[5]")} AS event_time, try_cast(f[6] AS DOUBLE) AS latitude,
               try_cast(f[7] AS DOUBLE) AS longitude, try_cast(f[8] AS INT) AS altitude_ft,
               try_cast(f[9] AS INT) AS speed_kmh, try_cast(f[10] AS INT) AS heading_deg,
               f[11] AS status, f[12] AS origin, f[13] AS destination
        FROM (
            SELECT file_name, list_transform(
                regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1),
                lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '\"', '"'), field), '')
            ) AS f
            FROM (SELECT file_name, unnest(string_split(content, chr(10))[2:]) AS line FROM history_files)
            WHERE regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN}){{13}}')
        )
    )
    WHERE (f[5] IS NULL) = (event_time IS NULL)
      AND (f[6] IS NULL) = (latitude IS NULL) AND (f[7] IS NULL) = (longitude IS NULL)
      AND f[8:10] IS NOT DISTINCT FROM CAST([altitude_ft, speed_kmh, heading_deg] AS VARCHAR[])
"""


def _backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None, metric: Metric
) -> DataFrame:
    """Rebuild ``metric`` from the history, overwriting the directory that consumer jobs use for the same ``work_dir``."""
    csv_sink = CsvSink(
        spark, f"{work_dir or make_unique_path(spark, 'backfill')}/output"
    )
    backfill(read_table(spark, data_dir, "flight_history"), [csv_sink], [metric])
    return csv_sink.read_figure(metric)
