"""Hot key detection, salting and broadcast helpers for joins on skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import SHUFFLE_PARTITIONS, is_local

# Session config keys and their defaults.
MAX_BROADCAST_ROWS = "spark.skyledger.maxBroadcastRows"
MIN_SLICE_ROWS = "spark.skyledger.minSliceRows"
RANGE_ROWS = "spark.skyledger.backlogRangeRows"
BATCHES_PER_MERGE = "spark.skyledger.batchesPerMerge"
_DEFAULTS = {
    MAX_BROADCAST_ROWS: 500_000,
    MIN_SLICE_ROWS: 8192,
    RANGE_ROWS: 200_000_000,
    BATCHES_PER_MERGE: 0,
}

# A slice is the subset of a hot key's rows that one task handles. Sampling this many rows per slice
# caps the sample at about a million rows, regardless of table size.
PROBES_PER_SLICE = 64
_SLICES_PER_TASK = 8
_MAX_SLICES = 16_384
_STREAM_SLICES = 16


def get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_task_count(spark: SparkSession) -> int:
    """Return the target parallelism. Local mode ignores Spark's default partition count, which is too high there."""
    partitions = (
        spark.conf.get(SHUFFLE_PARTITIONS, "1")
        if is_local(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS)
    )
    return max(int(partitions), spark.sparkContext.defaultParallelism)


def is_broadcastable(df: DataFrame, entries: Column | None = None) -> bool:
    """Check a narrow lookup table's row count against the broadcast limit. ``entries`` weights rows with arrays."""
    size = df.count() if entries is None else df.agg(F.sum(entries)).first()[0] or 0
    return size <= get_int_setting(df.sparkSession, MAX_BROADCAST_ROWS)


def broadcast_if_small(df: DataFrame, entries: Column | None = None) -> DataFrame:
    """Hint a broadcast join if the lookup table is small, and a sort-merge join otherwise.

    The sort-merge join is not salted. Use ``lookup_join`` if the other side may have hot keys.
    """
    return F.broadcast(df) if is_broadcastable(df, entries) else df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
    entries: Column | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, broadcasting ``lookup`` if small or else salting the hot keys of ``df``.

    A streaming DataFrame cannot be sampled for skew, so every key gets a fixed number of salt values.
    """
    if is_broadcastable(lookup, entries):
        return df.join(F.broadcast(lookup), list(keys), how)
    if df.isStreaming:
        return _join_with_salt(
            df, lookup.hint("merge"), keys, F.lit(_STREAM_SLICES), spread_by, how
        )
    return salted_join(
        df, lookup.hint("merge"), keys, find_hot_keys(df, keys), spread_by, how
    )


def get_max_sample_size(spark: SparkSession) -> int:
    """Return the target sample size, in rows, for the largest tables."""
    return PROBES_PER_SLICE * min(_SLICES_PER_TASK * get_task_count(spark), _MAX_SLICES)


def slice_rows(spark: SparkSession, total_rows: int) -> float:
    """Return the target number of rows per slice for a table with ``total_rows`` rows."""
    return max(
        total_rows * PROBES_PER_SLICE / get_max_sample_size(spark),
        get_int_setting(spark, MIN_SLICE_ROWS),
        PROBES_PER_SLICE,
    )


def sample_for_skew(df: DataFrame) -> DataFrame | None:
    """Return a bounded sample for hot key detection, or None if ``df`` fits in one slice.

    The sample only affects partitioning, never results. Prefer sampling a stored table before
    filtering it: the count then comes from file footers, and filters run only on the sample.
    """
    total_rows = df.count()
    rows_per_slice = slice_rows(df.sparkSession, total_rows)
    return (
        df.sample(PROBES_PER_SLICE / rows_per_slice, seed=0)
        if total_rows > rows_per_slice
        else None
    )


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize and broadcast sampling results so retried tasks partition rows identically; None if empty."""
    table = df.toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
        if table.num_rows
        else None
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that need more than one slice, with their ``slices`` count, or None if there are none."""
    sample = sample_for_skew(df.select(*keys))
    return None if sample is None else find_hot_keys_in_sample(sample, keys)


def find_hot_keys_in_sample(sample: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Like ``find_hot_keys``, but use an existing sample."""
    return _filter_hot_keys(sample.groupBy(*keys).count(), keys, PROBES_PER_SLICE)


def find_hot_keys_in_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Like ``find_hot_keys``, but use a stored row ``count`` per key instead of sampling."""
    total_rows = counts.agg(F.sum("count")).first()[0] or 0
    return _filter_hot_keys(counts, keys, slice_rows(counts.sparkSession, total_rows))


def _filter_hot_keys(
    counts: DataFrame, keys: Sequence[str], rows_per_slice: float
) -> DataFrame | None:
    num_slices = F.ceil(F.col("count") / rows_per_slice).alias("slices")
    return materialize_if_nonempty(
        counts.filter(F.col("count") > rows_per_slice).select(*keys, num_slices)
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left equi-join, salting the ``hot_keys`` of ``skewed`` to spread them across tasks.

    The salt is a hash of ``spread_by``. Only rows of ``other`` that match a hot key are replicated.
    """
    if hot_keys is None:
        return skewed.join(other, list(keys), how)
    hot_key_cols = [name for name in keys if name in hot_keys.columns]
    skewed = skewed.join(hot_keys, hot_key_cols, "left")
    other = other.join(hot_keys, hot_key_cols, "left")
    return _join_with_salt(
        skewed, other, keys, F.coalesce("slices", F.lit(1)), spread_by, how
    )


def _join_with_salt(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    num_slices: Column,
    spread_by: str | Column,
    how: str,
) -> DataFrame:
    salted = skewed.withColumn("salt", F.pmod(F.xxhash64(spread_by), num_slices))
    replicated = other.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    return (
        salted.drop("slices")
        .join(replicated.drop("slices"), [*keys, "salt"], how)
        .drop("salt")
    )
