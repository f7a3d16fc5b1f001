"""Tests that skew-handling operators match plain Spark results while splitting hot keys across tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from skyledger.operators.encounters import close_encounters
from skyledger.operators.measures import max_measure, min_measure, count_measure, total
from skyledger.operators.ordering import KeyOrder
from skyledger.operators.skew import find_hot_keys, salted_join
from skyledger.operators.summaries import compute_exact_percentiles
from skyledger.session import SHUFFLE_PARTITIONS, overridden
from tests.building import collect_sorted_rows
from tests.comparing import assert_same_rows

ROW_COUNT = 30_000

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where key 0 has two thirds of the rows, half of them with the same time."""
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "if(id % 3 = 0, id % 500 + 1, 0) AS key",
        "if(id % 3 = 1, 2500, pmod(hash(id), 5000)) AS time",
        "pmod(hash(id, 1), 7) AS value",
    )


def make_unsalted_window():
    return Window.partitionBy("key").orderBy("time", "id")


def get_max_group_size(df, *columns) -> int:
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    ("order", "keep_highest"), [(["time", "id"], None), (["time"], "id")]
)
def test_hot_key_is_split_into_small_slices(rows, order, keep_highest):
    key_order = KeyOrder(rows, ["key"], order, keep_highest)
    assert (
        get_max_group_size(key_order.with_overlap(1), *key_order.partition)
        < ROW_COUNT / 15
    )


def test_neighbours_match_lag_and_lead_across_slices(rows):
    expected_df = rows.withColumns(
        {
            "previous": F.lag("id").over(make_unsalted_window()),
            "next": F.lead("id").over(make_unsalted_window()),
        }
    )
    sliced_df = KeyOrder(rows, ["key"], ["time", "id"]).with_neighbours("id")
    neighbour_ids = {side: F.col(f"{side}.id") for side in ("previous", "next")}
    assert_same_rows(
        sliced_df.withColumns(neighbour_ids).select(*expected_df.columns), expected_df
    )


def test_wide_overlap_counts_only_deduplicated_rows(rows):
    deduplicated_df = rows.groupBy("key", "time").agg(F.max("id").alias("id"))
    key_order = KeyOrder(rows, ["key"], ["time"], keep_highest="id")

    def build_lag_lead_columns(window):
        return {
            "behind": F.lag("id", 9).over(window),
            "ahead": F.lead("id", 9).over(window),
        }

    sliced_df = key_order.without_overlap(
        key_order.with_overlap(9).withColumns(
            build_lag_lead_columns(key_order.window())
        )
    )
    expected_df = deduplicated_df.withColumns(
        build_lag_lead_columns(make_unsalted_window())
    )
    assert_same_rows(sliced_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_accumulate_across_slices(rows, inclusive):
    cumulative_window = make_unsalted_window().rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    expected_df = rows.withColumns(
        {
            "sum": F.sum("value").over(cumulative_window),
            "top": F.max("id").over(cumulative_window),
        }
    )
    key_order = KeyOrder(rows, ["key"], ["time", "id"])
    sliced_df = key_order.with_running(
        rows, inclusive=inclusive, sum=total("value"), top=max_measure("id")
    )
    assert_same_rows(sliced_df.select(*expected_df.columns), expected_df)


def test_collapses_runs_spanning_multiple_slices(rows):
    stages_df = rows.withColumn("stage", F.floor(F.col("time") / 1200))
    key_order = KeyOrder(stages_df, ["key"], ["time", "id"])
    same_stage_conditions = (
        F.col(f"{side}.stage") == F.col("stage") for side in ("previous", "next")
    )
    neighbours_df = key_order.with_neighbours("stage")
    runs_df = key_order.collapse_runs(
        neighbours_df,
        ["stage"],
        *same_stage_conditions,
        size=count_measure(),
        at=min_measure("time"),
    )
    assert_same_rows(
        runs_df,
        stages_df.groupBy("key", "stage").agg(
            F.count("*").alias("size"), F.min("time").alias("at")
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_with_balanced_partitions(spark, rows, how):
    right_df = spark.range(600).selectExpr("id % 300 AS key", "id AS partner")
    hot_keys_df = find_hot_keys(rows, ["key"])
    assert collect_sorted_rows(hot_keys_df, "key") == [(0,)]
    joined_df = salted_join(
        rows, right_df, ["key"], hot_keys_df, spread_by="id", how=how
    )
    assert_same_rows(joined_df, rows.join(right_df, "key", how))
    assert (
        get_max_group_size(
            joined_df.select(F.spark_partition_id().alias("task")), "task"
        )
        < 0.45 * joined_df.count()
    )


def test_close_encounters_counts_all_pairs_for_high_frequency_reports(spark):
    """AI101 reports every millisecond for 100 seconds; QZ1 reports once at the midpoint."""
    history_df = spark.range(100_001).selectExpr(
        "id",
        "if(id < 100000, 'AI101', 'QZ1') AS flight_id",
        "timestamp_millis(if(id < 100000, id, 50000)) AS event_time",
        "20.0 AS latitude",
        "80.0 AS longitude",
        "30000 AS altitude_ft",
    )
    assert collect_sorted_rows(
        close_encounters(history_df), "flight_a", "flight_b", "close_pairs"
    ) == [("AI101", "QZ1", 60_001)]


def test_exact_percentiles_match_numpy(spark):
    values = np.random.default_rng(3).standard_cauchy(5000) * 1e6
    groups = {
        "spread": values.astype(int),
        "equal": np.full(300, 7),
        "single": np.array([-1]),
    }
    df = spark.createDataFrame(
        [(name, int(v)) for name, group_values in groups.items() for v in group_values],
        "name string, v long",
    )
    percentiles = (1, 50, 99, 100)
    expected = [
        (
            name,
            len(group_values),
            *np.percentile(group_values, percentiles, method="inverted_cdf"),
        )
        for name, group_values in groups.items()
    ]
    assert collect_sorted_rows(
        compute_exact_percentiles(df, "name", "v", percentiles)
    ) == sorted(expected)


def test_slices_key_with_many_boundary_markers_when_codegen_is_disabled(spark):
    """Interpreted plans copy every joined column into every row, which would be infeasible with all 60,000 boundary markers."""
    spark_conf = {SHUFFLE_PARTITIONS: "128", "spark.sql.codegen.wholeStage": "false"}
    with overridden(
        spark, {**spark_conf, "spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        key_order = KeyOrder(
            spark.range(60_000).selectExpr("id", "0 * id AS key"), ["key"], ["id"]
        )
        neighbours_df = key_order.with_neighbours("id")
        slice_counts_df = neighbours_df.groupBy("slice").agg(
            F.count_if(F.col("previous.id") == F.col("id") - 1).alias("right")
        )
        assert collect_sorted_rows(
            slice_counts_df.agg(F.sum("right"), F.max("right"))
        ) == [(59_999, 64)]
