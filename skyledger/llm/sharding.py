"""Shard documents by Maglev consistent hashing (Eisenbud et al., 2016), using only built-in Spark functions.

The lookup table is balanced across shards to within one slot. Adding or removing a shard reassigns
close to the minimum number of documents, so a growing dataset does not need a full rewrite.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import integers

# The lookup table is broadcast. This limit allows 100 slots each for 10,000 shards.
MAX_SLOTS = 1_000_003


def build_lookup_table(shards: Sequence[int], slots: int = 65_537) -> list[int]:
    """Map each slot to a shard. Shards take their next preferred free slot round-robin, in ascending order."""
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(shards) == len(set(shards)) <= slots:
        raise ValueError(
            "shards must be distinct, and between one and as many as there are slots"
        )
    table: list[int | None] = [None] * slots
    shard_preferences = [
        (shard, _slot_preferences(shard, slots)) for shard in sorted(shards)
    ]
    for shard, preferences in islice(cycle(shard_preferences), slots):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def assign_shards(
    docs: DataFrame, shards: Sequence[int], key: str = "doc_id", slots: int = 65_537
) -> DataFrame:
    """Add the ``slot`` that each row's ``key`` hashes to and the ``shard`` that owns it, without a shuffle.

    Row order is preserved. Equal keys map to the same shard, as do all null keys. The text column is not
    read unless it is the key. Existing ``slot`` and ``shard`` columns are replaced.
    """
    slot_assignments = F.posexplode(integers(build_lookup_table(shards, slots))).alias(
        "slot", "shard"
    )
    table = docs.sparkSession.range(1, numPartitions=1).select(slot_assignments)
    docs_with_slots = docs.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    ).drop("shard")
    return docs_with_slots.join(
        F.broadcast(table), docs_with_slots["slot"] == table["slot"]
    ).drop(table["slot"])


def write_shards(
    sharded_docs: DataFrame, output_dir: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Returns the number of ``rows`` written per shard. Spark splits a large shard across several tasks and files.
    """
    writer = sharded_docs.hint("rebalance", "shard").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.parquet(output_dir, partitionBy="shard")
    written_docs = sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        output_dir
    )
    return written_docs.groupBy("shard").agg(F.count("*").alias("rows"))


def _slot_preferences(shard: int, slots: int) -> Iterator[int]:
    """Generate a slot permutation that depends only on the shard. ``slots`` is prime, so any stride visits all."""
    skip, offset = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest()), slots
    )
    return (position % slots for position in count(offset, skip % (slots - 1) + 1))
