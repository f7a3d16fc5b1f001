"""Compute one cycle of an earliest-deadline-first (EDF) schedule in parallel over slot ranges.

The first pass simulates each range with an empty backlog. Summaries of these simulations determine
the actual backlog at the start of each range. A second pass includes that backlog and assigns the
same slots as a sequential run over the whole cycle. Range boundaries never affect the result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import slice_rows, get_task_count

_TURNS_PER_ROW = 4096


class Block(NamedTuple):
    """A schedulable block. Blocks sort by priority, earliest deadline first."""

    deadline: int
    stream: int
    turn: int
    release: int


_TRIAL_COLUMNS = ("part", "idle", "served", *Block._fields)
_BACKLOG_COLUMNS = ("part", *Block._fields)
_SLOT_COLUMNS = ("stream", "turn", "slot_in_cycle")


def assign_cycle_slots(streams: DataFrame, cycle_length: int) -> DataFrame:
    """Assign ``slot_in_cycle`` by ``stream`` and ``turn`` for the first ``turns`` blocks of each stream's ``share``."""
    spark = streams.sparkSession
    first_turn = F.col("first")
    last_turn = F.col("turns") - 1
    n_streams, total_turns = streams.agg(F.count("*"), F.sum("turns")).first()
    # At most one block per stream is pending at the end of a range, so the entire backlog fits in one range.
    range_size = max(math.ceil(slice_rows(spark, total_turns or 0)), n_streams)
    blocks = (
        streams.withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_turn, F.lit(_TURNS_PER_ROW)))
        )
        .repartition(get_task_count(spark), "stream", "first")
        .withColumn(
            "turn",
            F.explode(
                F.sequence(
                    first_turn, F.least(first_turn + _TURNS_PER_ROW - 1, last_turn)
                )
            ),
        )
        .withColumns(slot_window(F.col("turn"), F.col("share"), cycle_length))
        .withColumn("part", integer_divide(F.col("release"), F.lit(range_size)))
        .select(*_BACKLOG_COLUMNS)
    )
    trials = blocks.groupBy("part").applyInArrow(
        lambda table: _simulate_range(range_size, table),
        _build_long_schema(_TRIAL_COLUMNS),
    )
    backlog = trials.groupBy().applyInArrow(
        _propagate_backlog, _build_long_schema(_BACKLOG_COLUMNS)
    )
    blocks_by_range = blocks.unionByName(backlog).groupBy("part")
    return blocks_by_range.applyInArrow(
        lambda table: _assign_range_slots(range_size, table),
        _build_long_schema(_SLOT_COLUMNS),
    )


def slot_window(
    block_idx: Column, share: Column, cycle_length: int
) -> dict[str, Column]:
    """Compute a block's ``release`` and ``deadline``, using decimals as intermediate products can overflow 64 bits."""
    numerator = block_idx.cast("decimal(19, 0)") * cycle_length
    return {
        "release": integer_divide(numerator, share),
        "deadline": integer_divide(numerator + cycle_length + share - 1, share),
    }


def integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def earliest_deadline_first(blocks: Iterable[Block], slots: range) -> dict[Block, int]:
    """Map each block scheduled within ``slots`` to its slot. A slot stays idle if no block is ready."""
    unreleased = sorted(blocks, key=lambda block: block.release, reverse=True)
    ready_queue = []
    assignments = {}
    slot = slots.start
    while (unreleased or ready_queue) and slot < slots.stop:
        while unreleased and unreleased[-1].release <= slot:
            heapq.heappush(ready_queue, unreleased.pop())
        if ready_queue:
            assignments[heapq.heappop(ready_queue)] = slot
            slot += 1
        else:
            slot = unreleased[-1].release
    return assignments


def _schedule_range(
    range_size: int, table: pa.Table
) -> tuple[int, list[Block], dict[Block, int]]:
    range_id = table["part"][0].as_py()
    blocks = list(map(Block._make, _rows(table, Block._fields)))
    return (
        range_id,
        blocks,
        earliest_deadline_first(
            blocks, range(range_id * range_size, (range_id + 1) * range_size)
        ),
    )


def _simulate_range(range_size: int, table: pa.Table) -> pa.Table:
    """Simulate a range with no backlog, reporting its idle slot count and whether each block due after it was scheduled.

    Always emits at least one block, so the idle count is reported for every simulated range.
    """
    range_id, blocks, assignments = _schedule_range(range_size, table)
    backlog_candidates = [
        block for block in blocks if block.deadline > (range_id + 1) * range_size
    ] or [max(blocks)]
    return _table(
        [
            (range_id, range_size - len(assignments), int(block in assignments), *block)
            for block in backlog_candidates
        ],
        _TRIAL_COLUMNS,
    )


def _propagate_backlog(trials: pa.Table) -> pa.Table:
    """Compute the backlog of pending blocks at the start of each range.

    Each block carried into a range consumes an idle slot. Once none remain, it displaces the
    lowest-priority carried or scheduled block. Blocks the simulation left unscheduled stay in the backlog.
    """
    backlog = {}
    for (range_id, idle_slots), rows in groupby(
        sorted(_rows(trials, _TRIAL_COLUMNS)), key=lambda row: row[:2]
    ):
        carried = backlog.get(range_id, [])
        scheduled = []
        unscheduled = []
        for _, _, was_scheduled, *block in rows:
            (scheduled if was_scheduled else unscheduled).append(Block(*block))
        backlog[range_id + 1] = unscheduled + heapq.nlargest(
            max(len(carried) - idle_slots, 0), carried + scheduled
        )
    return _table(
        [
            (range_id, *block)
            for range_id, blocks in backlog.items()
            for block in blocks
        ],
        _BACKLOG_COLUMNS,
    )


def _assign_range_slots(range_size: int, table: pa.Table) -> pa.Table:
    _, _, assignments = _schedule_range(range_size, table)
    return _table(
        [(block.stream, block.turn, slot) for block, slot in assignments.items()],
        _SLOT_COLUMNS,
    )


def _build_long_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} long" for name in columns)


def _rows(table: pa.Table, columns: Iterable[str]) -> Iterable[tuple[int, ...]]:
    return zip(*(table[name].to_numpy().tolist() for name in columns))


def _table(rows: list[tuple[int, ...]], columns: Iterable[str]) -> pa.Table:
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], pa.int64())
            for i, name in enumerate(columns)
        }
    )
