"""Interleave sources to target weights by proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. At weight ``w``, block ``j`` (zero-based) is released at
slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released
block with the earliest deadline. After any number of slots, each source is less than one block away
from its target share, so training can stop at any point and still see the intended mixture.

The schedule is periodic, with a cycle length that depends only on the weights. One cycle is computed
in Spark, regardless of its length, and joined to the corpus to assign each block a slot.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from enum import Enum
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.fair_slots import assign_cycle_slots, integer_divide, slot_window
from skyledger.operators.skew import broadcast_if_small, lookup_join, get_task_count
from skyledger.workspace import stage


class Sources(Enum):
    OTHERS = "all sources that have no weight of their own, taken as one"


Weights = Mapping[str | None | Sources, float] | DataFrame

BLOCK_ROWS = 4
_FLOAT_STEPS = 2**53
_BUCKETS_PER_TASK = 2
_PLAN_COLUMNS = (
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)


def compute_temperature_weights(
    docs: DataFrame, temperature: float = 2.0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute weights, in whole blocks, that downsample large sources without oversampling any source.

    A source of ``n`` times the average size is weighted as ``n ** (1 / temperature)`` times the average;
    smaller sources keep their size. Returns one ``weight`` row per ``source``, for any number of sources.
    """
    source_sizes = stage(
        _distinct_doc_sources(docs).groupBy("source").count(), "source-sizes"
    )
    size = F.col("count")
    avg_size = source_sizes.agg(F.avg(size)).first()[0] or 1.0
    # Round first so that floating-point error cannot add an extra block to an integer quota.
    quota = F.least(size, F.round(avg_size * (size / avg_size) ** (1 / temperature), 9))
    return source_sizes.select("source", F.ceil(quota / block_rows).alias("weight"))


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = BLOCK_ROWS,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each document (``doc_id``, ``source``) a position in the mixture.

    Adds the normalised ``weight`` of its source, its ``epoch``, its ``block`` with that block's
    ``release``, ``deadline`` and ``slot``, its ``position`` in training order, and whether it is
    ``selected``. The mixture ends at the first slot whose source is exhausted; the last block of
    a source may be partial. Each source is used up to ``epochs`` times, with an extra row for each
    selected repeat. Deadline ties are broken by source name in lexicographic order.

    ``weights`` is a mapping, or a DataFrame with one row per ``source`` and an integer ``weight``.
    Fractional weights are resolved to float precision, and every positive weight gets slots, however small.
    Weights of empty sources are redistributed among the rest. A null source is treated as a regular
    source. Documents from unweighted sources are not selected and have no position. Rows are deduplicated
    by id and source, with nulls treated as equal. Other columns are not read.
    """
    if min(block_rows, epochs) < 1:
        raise ValueError("block_rows and epochs must be at least 1")
    with_streams = (
        _with_streams_from_table
        if isinstance(weights, DataFrame)
        else _with_streams_from_mapping
    )
    members = stage(
        _with_random_sort_key(with_streams(_distinct_doc_sources(docs), weights), seed),
        "members",
    )
    bucket_counts = stage(
        members.groupBy("stream", "share", "bucket").count(), "bucket-sizes"
    )

    share = F.col("share")
    block = F.col("block")
    epoch = F.col("epoch")
    num_blocks = integer_divide(
        F.sum("count") * epochs + block_rows - 1, F.lit(block_rows)
    )
    streams = (
        bucket_counts.filter(share.isNotNull())
        .groupBy("stream", "share")
        .agg(num_blocks.alias("block"))
    )
    cycle_length = streams.agg(F.sum(share)).first()[0] or 1
    # The mixture ends once a source is exhausted, so turns after its first missing block need no slots.
    slots = stage(
        assign_cycle_slots(
            streams.withColumn("turns", F.least(share, block + 1)), cycle_length
        ),
        "cycle",
    )
    slot = integer_divide(block, share) * cycle_length + F.col("slot_in_cycle")
    end = (
        streams.withColumn("turn", block % share)
        .join(slots, ["stream", "turn"])
        .agg(F.min(slot))
        .first()[0]
        or 0
    )

    rank = epoch * F.col("supply") + F.col("rank")
    schedule_columns = {
        "weight": F.coalesce(share / cycle_length, F.lit(0.0)),
        **slot_window(block, share, cycle_length),
        "slot": slot,
        "position": slot * block_rows + rank % block_rows,
        "selected": F.coalesce(slot < end, F.lit(False)),
    }
    # Unweighted documents match no slot. Use their rank as the turn to avoid skew on the join key.
    docs_with_blocks = (
        _rank_within_streams(members, bucket_counts)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn(
            "block", F.when(share.isNotNull(), integer_divide(rank, F.lit(block_rows)))
        )
        .withColumn("turn", F.coalesce(block % share, rank))
    )
    return (
        lookup_join(
            docs_with_blocks, slots, ["stream", "turn"], spread_by="rank", how="left"
        )
        .withColumns(schedule_columns)
        .filter((epoch == 0) | F.col("selected"))
        .select("doc_id", "source", *_PLAN_COLUMNS)
    )


def mix_documents(docs: DataFrame, weights: Weights, **options: int) -> DataFrame:
    """Return the rows of ``docs`` selected by ``plan_mixture``, in training order and with the original schema."""
    plan = plan_mixture(docs, weights, **options).filter("selected")
    plan = stage(plan.select("doc_id", "source", "position"), "mixture")
    join_condition = docs["doc_id"].eqNullSafe(plan["doc_id"]) & docs["source"].cast(
        "string"
    ).eqNullSafe(plan["source"])
    return (
        docs.join(broadcast_if_small(plan), join_condition)
        .orderBy(plan["position"])
        .select(docs["*"])
    )


def _slots_per_cycle(weights: Sequence[float]) -> list[int]:
    """Convert ``weights`` to integer slot counts with the same ratios, up to float precision."""
    if not any(weights):
        return [0] * len(weights)
    exact_weights = [_as_fraction(float(weight)) for weight in weights]
    total = sum(exact_weights)
    cycle_length = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights)),
        _FLOAT_STEPS,
    )
    return [math.ceil(weight / total * cycle_length) for weight in exact_weights]


def _as_fraction(weight: float) -> Fraction:
    approximation = Fraction(weight).limit_denominator()
    return (
        approximation
        if math.isclose(approximation, weight, rel_tol=1e-15)
        else Fraction(str(weight))
    )


def _distinct_doc_sources(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("source").cast("string")).distinct()


def _with_streams_from_table(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Like ``_with_streams_from_mapping``, but join a DataFrame of weights without collecting it to the driver."""
    # Build a non-null join key that sorts the null source last.
    key = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
    keyed_weights = weights.select(key.alias("key"), "weight")
    weight = F.col("weight")
    valid_count = F.count_distinct(
        F.when((weight >= 0) & (weight == F.floor(weight)), F.col("key"))
    )
    if keyed_weights.agg(valid_count != F.count("*")).first()[0]:
        raise ValueError(
            "a table of weights needs one row per source, and whole weights that are not negative"
        )
    stream = F.row_number().over(Window.orderBy("key")).cast("long")
    streams = keyed_weights.select(
        "key",
        stream.alias("stream"),
        F.nullif(weight.cast("long"), F.lit(0)).alias("share"),
    )
    joined = lookup_join(
        members.withColumn("key", key),
        stage(streams, "streams"),
        ["key"],
        "doc_id",
        how="left",
    )
    return joined.select(
        "doc_id", "source", F.coalesce("stream", F.lit(0)).alias("stream"), "share"
    )


def _with_streams_from_mapping(
    members: DataFrame, weights: Mapping[str | None | Sources, float]
) -> DataFrame:
    """Add ``stream`` (numbered in source name order) and ``share`` (slots per cycle, null if unweighted)."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    names = sorted(weights, key=lambda name: (not isinstance(name, str), str(name)))
    allocations = dict(
        zip(names, enumerate(_slots_per_cycle([weights[name] for name in names])))
    )
    default_stream, default_share = allocations.pop(Sources.OTHERS, (len(names), 0))
    schema = pa.schema({"name": pa.string(), "stream": pa.int64(), "share": pa.int64()})
    streams = pa.Table.from_pylist(
        [dict(zip(schema.names, (name, *allocations[name]))) for name in allocations],
        schema,
    )
    streams = F.broadcast(members.sparkSession.createDataFrame(streams))
    return members.join(
        streams, F.col("source").eqNullSafe(F.col("name")), "left"
    ).select(
        "doc_id",
        "source",
        F.coalesce("stream", F.lit(default_stream)).alias("stream"),
        F.nullif(F.coalesce("share", F.lit(default_share)), F.lit(0)).alias("share"),
    )


def _with_random_sort_key(members: DataFrame, seed: int) -> DataFrame:
    """Add a seeded random sort key, ``draw``, and its range ``bucket``."""
    # Buckets are contiguous ranges of the sort key, so the bucket count does not affect the order.
    bucket_bits = (
        _BUCKETS_PER_TASK * get_task_count(members.sparkSession)
    ).bit_length()
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    return members.withColumns(
        {"bucket": F.shiftright(sort_key, 64 - bucket_bits), "draw": sort_key}
    )


def _rank_within_streams(members: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per stream. Rank per bucket and add offsets, so no task sorts a whole source."""
    window = Window.partitionBy("stream")
    offset = F.sum("count").over(window.orderBy("bucket")) - F.col("count")
    offsets = counts.select(
        "stream",
        "bucket",
        offset.alias("before"),
        F.sum("count").over(window).alias("supply"),
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("stream", "bucket").orderBy("draw", "doc_id", "source")
    )
    return members.join(offsets, ["stream", "bucket"]).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )
