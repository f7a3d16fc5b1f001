"""Skew-aware window functions that never process a hot key in a single task.

A regular key is one window partition. A hot key is range-partitioned into slices of roughly equal
size, regardless of its distribution over time, using boundaries from a bounded sample. Adjacent slices
overlap by a few rows, so ``lag`` and ``lead`` are exact after one shuffle; running totals and runs are
completed from per-slice aggregates. The choice of boundaries never affects the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import floor_div
from skyledger.functions.evaluation import evaluate_once
from skyledger.operators.measures import Measure, merge_agg_exprs, row_agg_exprs
from skyledger.operators.skew import (
    PROBES_PER_SLICE,
    get_max_sample_size,
    materialize_if_nonempty,
    sample_for_skew,
)
from skyledger.workspace import stage

# Index bits per level of the search tree over marks (sampled rows), so a row joins at most 128 marks at once.
_NODE_BITS = 7


class KeyOrder:
    """Skew-aware windowing over rows partitioned by ``keys``, which must not be null, and sorted by ``order``.

    If ``keep_highest`` is set, rows with the same key and order are deduplicated to the one with the
    highest value in that column. ``prepare`` is applied to both ``table`` and its sample before
    ordering; it must process each row independently.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        keep_highest: str | None = None,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        sample = sample_for_skew(table)
        self.rows = prepare(table)
        self.probed = None if sample is None else prepare(sample)
        self._keys = list(keys)
        self._order = list(order)
        self._keep_highest = keep_highest
        self._marks = None if sample is None else self._find_marks()

    @property
    def is_sliced(self) -> bool:
        return self._marks is not None

    @property
    def partition(self) -> list[str]:
        """The shuffle key columns; grouping by a superset of them needs no additional shuffle."""
        return [*self._keys, "slice"] if self.is_sliced else self._keys

    def window(self) -> WindowSpec:
        """Return the window spec to apply to the result of ``with_overlap``."""
        return Window.partitionBy(*self.partition).orderBy(*self._order)

    def with_overlap(self, overlap: int) -> DataFrame:
        """Return the rows with each slice padded at both ends by at least ``overlap`` rows from adjacent slices."""
        df = self.rows
        if self.is_sliced:
            df = self._with_place(df)
            if self._keep_highest:
                df = df.filter(~self._outranked_by_mark())
            mark_idx = F.col("place")
            slice_ids = F.sequence(
                _slice_index(F.greatest(mark_idx - overlap, F.lit(0))),
                _slice_index(mark_idx + overlap),
            )
            df = df.withColumn("slice", F.explode(slice_ids))
            df = df.withColumn(
                "borrowed", F.col("slice") != _slice_index(mark_idx)
            ).drop("mark", "place")
        if self._keep_highest:
            dedup_window = Window.partitionBy(*self.partition).orderBy(
                *self._order, self._keep_highest
            )
            is_duplicate = (
                F.lead(self._sort_key()).over(dedup_window).eqNullSafe(self._sort_key())
            )
            df = (
                df.withColumn("outranked", is_duplicate)
                .filter(~F.col("outranked"))
                .drop("outranked")
            )
        return df

    def without_overlap(self, df: DataFrame) -> DataFrame:
        """Drop the overlap rows after the window functions have been applied."""
        return df.filter(~F.col("borrowed")).drop("borrowed") if self.is_sliced else df

    def with_neighbours(self, *columns: str) -> DataFrame:
        """Add ``previous`` and ``next`` structs holding ``columns`` from the adjacent rows of the same key."""
        values, window = F.struct(*columns), self.window()
        neighbours = {
            "previous": F.lag(values).over(window),
            "next": F.lead(values).over(window),
        }
        return self.without_overlap(self.with_overlap(1).withColumns(neighbours))

    def with_nearest(self, df: DataFrame, value: Column) -> DataFrame:
        """Set ``before`` and ``after`` to the key's previous and next non-null ``value``, at any distance.

        ``df`` must come from ``without_overlap``, and ``value`` must be a struct that starts with the sort columns.
        """
        directions = {"before": "lag", "after": "lead"}
        slice_exprs = {
            name: F.expr(f"{func}(sought) IGNORE NULLS").over(self.window())
            for name, func in directions.items()
        }
        df = df.drop(*directions).withColumn("sought", value)
        if not self.is_sliced:
            return df.withColumns(slice_exprs).drop("sought")

        df = stage(df, "slices")
        key_window = Window.partitionBy(*self._keys).orderBy("slice")
        cross_slice_values = F.struct(
            F.max("last")
            .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("before"),
            F.expr("lead(first) IGNORE NULLS").over(key_window).alias("after"),
        )
        # Safe to broadcast: one row per hot-key slice, so the sample size bounds the row count.
        carryover = (
            df.join(self._marks.select(*self._keys), self._keys, "left_semi")
            .groupBy(*self.partition)
            .agg(F.min("sought").alias("first"), F.max("sought").alias("last"))
            .select(*self.partition, cross_slice_values.alias("beyond"))
        )
        merged_exprs = {name: F.coalesce(name, f"beyond.{name}") for name in directions}
        partial = df.withColumns(slice_exprs).join(
            F.broadcast(carryover), self.partition, "left"
        )
        return partial.withColumns(merged_exprs).drop("sought", "beyond")

    def with_running(
        self,
        df: DataFrame,
        then_by: Sequence[str] = (),
        inclusive: bool = True,
        **measures: Measure,
    ) -> DataFrame:
        """Add each measure as a running aggregate per key, including the current row if ``inclusive``.

        ``df`` holds this instance's rows or rows with the same layout; ``then_by`` breaks ties in the sort order.
        """
        window = Window.partitionBy(*self.partition).orderBy(*self._order, *then_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        slice_exprs = {
            name: measure.aggregate(measure.value).over(running_window)
            for name, measure in measures.items()
        }
        if not self.is_sliced:
            return df.withColumns(slice_exprs)

        sliced = self._with_place(df).withColumn("slice", _slice_index(F.col("place")))
        prior_slices = (
            Window.partitionBy(*self._keys)
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_aggs = F.struct(
            *(
                measure.aggregate(name).over(prior_slices).alias(name)
                for name, measure in measures.items()
            )
        )
        # Safe to broadcast: one row per hot-key slice, so the sample size bounds the row count.
        carryover = (
            sliced.filter(F.col("mark").isNotNull())
            .groupBy(*self.partition)
            .agg(*row_agg_exprs(measures))
            .select(*self.partition, prior_aggs.alias("before"))
        )
        merged_exprs = {
            name: measure.combine(F.col(name), F.col("before")[name])
            for name, measure in measures.items()
        }
        partial = sliced.drop("mark", "place").withColumns(slice_exprs)
        return (
            partial.join(F.broadcast(carryover), self.partition, "left")
            .withColumns(merged_exprs)
            .drop("slice", "before")
        )

    def collapse_runs(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        linked_to_prev: Column,
        linked_to_next: Column,
        **measures: Measure,
    ) -> DataFrame:
        """Aggregate each run of consecutive linked rows into one row of keys, ``group_cols`` and measures.

        ``df`` must come from ``with_neighbours``. A null link condition is treated as false. Measures may
        use the columns ``opens`` and ``closes``, which flag a run's first and last row.
        """
        flags = {
            "opens": ~F.coalesce(linked_to_prev, F.lit(False)),
            "closes": ~F.coalesce(linked_to_next, F.lit(False)),
        }
        slice_window = Window.partitionBy(*self.partition, *group_cols).orderBy(
            *self._order
        )
        runs = (
            df.withColumns(flags)
            .withColumn("piece", F.count_if("opens").over(slice_window))
            .groupBy(*self.partition, *group_cols, "piece")
            .agg(
                *(F.bool_or(flag).alias(flag) for flag in flags),
                *row_agg_exprs(measures),
            )
        )
        if self.is_sliced:
            # Complete runs stay partitioned by slice; only runs split by a slice boundary are merged by key.
            merge_keys = [*self._keys, *group_cols, "home"]
            runs = (
                runs.withColumn(
                    "home", F.when(F.col("opens") & F.col("closes"), F.col("slice"))
                )
                .withColumn(
                    "run",
                    F.count_if("opens").over(
                        Window.partitionBy(*merge_keys).orderBy("slice", "piece")
                    ),
                )
                .groupBy(*merge_keys, "run")
                .agg(*merge_agg_exprs(measures))
            )
        return runs.select(*self._keys, *group_cols, *measures)

    def _sort_key(self) -> Column:
        return F.struct(*self._order) if len(self._order) > 1 else F.col(self._order[0])

    def _strides(self) -> list[int]:
        """Return the distance, in marks, between a node's entries at each tree level, starting from the root."""
        bits = get_max_sample_size(self.rows.sparkSession).bit_length()
        return [2**exponent for exponent in reversed(range(0, bits, _NODE_BITS))]

    def _find_marks(self) -> DataFrame | None:
        """Build a search tree for each hot key over its marks, which are sampled rows with distinct sort keys.

        A node holds every ``stride``-th element of the sorted ``marks``, starting at index ``place``.
        """
        rank = F.col(self._keep_highest) if self._keep_highest else F.lit(0)
        mark = F.struct(self._sort_key().alias("at"), rank.alias("rank"))
        deduplicated = F.filter(
            "marks",
            lambda mark, index: ~F.get("marks", index + 1)["at"].eqNullSafe(mark["at"]),
        )
        marks_by_key = self.probed.groupBy(*self._keys).agg(
            F.sort_array(F.collect_list(mark)).alias("marks")
        )
        hot_keys = marks_by_key.filter(F.size("marks") > PROBES_PER_SLICE).withColumn(
            "marks", evaluate_once(deduplicated)
        )
        nodes = F.concat(*map(_build_tree_level, self._strides()))
        return materialize_if_nonempty(
            hot_keys.filter(F.size("marks") > 0).select(*self._keys, F.inline(nodes))
        )

    def _with_place(self, df: DataFrame) -> DataFrame:
        """Add the key's last ``mark`` at or before each row (or its first, if none) and its index as ``place``."""
        df = df.withColumns({"place": F.lit(0), "sought": self._sort_key()})
        for stride in self._strides():
            df = df.withColumns({"stride": F.lit(stride), "entry": F.lit(0)})
            df = df.join(self._marks, [*self._keys, "stride", "place"], "left")
            for power in reversed(range(_NODE_BITS)):
                candidate = f"entry + {2**power}"
                df = df.withColumn(
                    "entry",
                    F.expr(
                        f"if(get(marks, {candidate}).at <= sought, {candidate}, entry)"
                    ),
                )
            match_exprs = {
                "place": F.col("place") + F.col("entry") * stride,
                "mark": F.get("marks", "entry"),
            }
            df = df.withColumns(match_exprs).drop("marks")
        df = df.withColumn("found", evaluate_once(F.struct(*match_exprs)))
        return (
            df.drop(*match_exprs, "sought", "stride", "entry")
            .select("*", "found.*")
            .drop("found")
        )

    def _outranked_by_mark(self) -> Column:
        """Flag lower-ranked duplicates of a mark. Marks are real rows, so this prunes large groups before the shuffle."""
        return F.col("mark.at").eqNullSafe(self._sort_key()) & (
            F.col(self._keep_highest) < F.col("mark.rank")
        )


def _build_tree_level(stride: int) -> Column:
    last_idx = F.size("marks") - 1
    span = stride << _NODE_BITS

    def build_node(start_idx: Column) -> Column:
        indices = F.sequence(
            start_idx, F.least(start_idx + span - 1, last_idx), F.lit(stride)
        )
        marks = F.transform(indices, lambda index: F.get("marks", index))
        return F.struct(
            F.lit(stride).alias("stride"),
            start_idx.alias("place"),
            marks.alias("marks"),
        )

    return F.transform(F.sequence(F.lit(0), last_idx, F.lit(span)), build_node)


def _slice_index(mark_idx: Column) -> Column:
    return floor_div(mark_idx, PROBES_PER_SLICE)
