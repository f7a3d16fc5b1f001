"""Generate candidate pairs of similar sets with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the signatures from a different starting offset, so those with the longest common
prefix are adjacent. Sets that share the first ``ROOT_DEPTH`` values form a bucket (``region``). A
bucket of up to ``LEAF_SIZE`` sets is a leaf, and all its pairs are candidates. A larger one is a hot
bucket, which is split on longer prefixes until its leaves are small. Trees are range-partitioned to
avoid skew, so even a bucket holding a third of all sets is distributed evenly across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.words import splitmix64_mix
from skyledger.operators.skew import lookup_join
from skyledger.workspace import stage

# A signature is one long per tree, and each long packs four 16-bit MinHash values.
TREES, ROOT_DEPTH = 32, 4
LEAF_SIZE = 8
_MAX_DEPTH = ROOT_DEPTH + 8
_TRIES = 2
# Probability that a pair exactly at the similarity threshold fails one of the two signature filters.
_FALSE_NEGATIVE_RATE = 2e-5
_PERMUTATIONS = (
    splitmix64_mix(np.arange(1, TREES * ROOT_DEPTH + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    | 1
)
_CANDIDATES_SCHEMA = (
    "node long, neighbour long, depth long, region long, population long, size long"
)


def compute_minhash_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a signature of ``TREES`` longs for each array of 64-bit hashes. Empty arrays get all zeros."""
    sizes = np.array([len(hashes) for hashes in sets], dtype=int)
    minhashes = np.zeros((len(sets), len(_PERMUTATIONS)), np.uint16)
    if sizes.any():
        hashes = np.concatenate(sets).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        minhashes[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in _PERMUTATIONS
            ]
        )
    return minhashes.view(np.int64)


def forest_candidates(
    nodes: DataFrame, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (``a``, ``b``) and hot-bucket nodes, given ``node``, ``size`` and ``signature``.

    Two sets that reach ``min_similarity`` share a bucket in several trees. Either one of those buckets
    is a leaf, making them a candidate pair, or both are returned as hot-bucket nodes. Such nodes are
    paired only with their top few candidates (longest-prefix neighbours and bucket centres), so the
    caller must search for their remaining edges.
    """
    sort_keys = ["tree", "root", "tail", "node"]
    trees = (
        _build_tree_entries(nodes)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    collisions = stage(trees.mapInArrow(_walk_trees, _CANDIDATES_SCHEMA), "forest")
    leaf_pairs = collisions.filter(F.col("region").isNull()).select("node", "neighbour")

    by_node = Window.partitionBy("node")
    node_stats = {
        "regions": F.count("*").over(by_node),
        "centrality": F.sum(F.ceil(F.log2("population"))).over(by_node),
    }
    hot_entries = collisions.filter(F.col("region").isNotNull()).withColumns(node_stats)
    hot_entries = stage(
        hot_entries.filter(
            F.col("regions") >= _binomial_lower_bound(TREES, min_similarity**ROOT_DEPTH)
        ),
        "crowds",
    )
    # Variants of a text are more similar to the original than to each other, and the original is in every large bucket.
    most_central = F.max(
        F.struct("centrality", (-F.col("size")).alias("brevity"), "node")
    )
    centres = stage(
        hot_entries.groupBy("region").agg(most_central.alias("centre")), "centres"
    )
    nearest_neighbours = _top_candidates(
        F.when(
            F.col("neighbour").isNotNull(),
            F.struct("depth", F.col("neighbour").alias("node")),
        )
    )
    hot_pairs = lookup_join(hot_entries, centres, ["region"], spread_by="node").groupBy(
        "node"
    )
    hot_pairs = hot_pairs.agg(
        F.concat(nearest_neighbours, _top_candidates(F.col("centre"))).alias("partners")
    ).select("node", F.explode("partners"))

    pairs = leaf_pairs.union(hot_pairs).toDF("a", "b").filter(F.col("a") != F.col("b"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pairs.distinct(), hot_entries.select("node").distinct()


def may_be_similar(
    signature_a: Column, signature_b: Column, min_similarity: float
) -> Column:
    """Check whether two signatures match on enough MinHash values to justify an exact set comparison."""

    def count_matches(a: Column, b: Column) -> Column:
        lanes = (
            F.shiftright(a.bitwiseXOR(b), 16 * lane).bitwiseAND(0xFFFF)
            for lane in range(ROOT_DEPTH)
        )
        return sum((lane == 0).cast("int") for lane in lanes)

    n_matches = F.aggregate(
        F.zip_with(signature_a, signature_b, count_matches),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return n_matches >= _binomial_lower_bound(len(_PERMUTATIONS), min_similarity)


def _binomial_lower_bound(n_trials: int, success_prob: float) -> int:
    """Return the largest success count reached with probability at least ``1 - _FALSE_NEGATIVE_RATE``."""
    pmf = (
        comb(n_trials, k) * success_prob**k * (1 - success_prob) ** (n_trials - k)
        for k in range(n_trials + 1)
    )
    return sum(cdf <= _FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))


def _top_candidates(scored_candidate: Column) -> Column:
    """Select the top ``_TRIES`` distinct nodes from a node's candidates, of which there are at most ``TREES``."""
    return F.slice(
        F.array_distinct(
            F.sort_array(F.collect_set(scored_candidate), asc=False)["node"]
        ),
        1,
        _TRIES,
    )


def _build_tree_entries(nodes: DataFrame) -> DataFrame:
    """Build one row per node and tree. ``tail`` extends ``root`` with one byte from each of the next eight values."""
    next_bands = [
        F.col("signature")[(F.col("tree") + offset) % TREES].bitwiseAND(
            0x00FF00FF00FF00FF
        )
        for offset in (1, 2)
    ]
    entries = nodes.select(
        "node", "size", "signature", F.posexplode("signature").alias("tree", "root")
    )
    tail = F.shiftleft(next_bands[0], 8).bitwiseOR(next_bands[1])
    return entries.select("tree", "root", tail.alias("tail"), "node", "size")


def _run_ids_and_lengths(same_as_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's run id and run length, given a mask of the entries that share a run with the next."""
    run_ids = np.concatenate([[0], np.cumsum(~same_as_next)])
    return run_ids, np.bincount(run_ids)[run_ids]


def _walk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit all pairs within each leaf, with a null ``region``, and one row per entry in each hot bucket."""
    for batch in filter(len, batches):
        tree, root, tail, node, size = (column.to_numpy() for column in batch.columns)
        equal_bytes = (tail[1:] ^ tail[:-1]).astype(">i8").view(np.uint8).reshape(
            -1, 8
        ) == 0
        same_bucket = (tree[1:] == tree[:-1]) & (root[1:] == root[:-1])
        prefix_lengths = same_bucket * (
            ROOT_DEPTH + np.logical_and.accumulate(equal_bytes, axis=1).sum(axis=1)
        )
        bucket_ids, bucket_sizes = _run_ids_and_lengths(same_bucket)
        # The first and last buckets may continue in other batches, so treat them as hot rather than fully searched.
        is_hot = (
            (bucket_sizes > LEAF_SIZE)
            | (bucket_ids == 0)
            | (bucket_ids == bucket_ids[-1])
        )

        def build_batch(
            indices: np.ndarray, neighbour_indices: np.ndarray, depths: np.ndarray
        ) -> pa.RecordBatch:
            columns = {
                "node": node[indices],
                "neighbour": pa.array(node[neighbour_indices], mask=depths == 0),
                "depth": depths,
                "region": pa.array(
                    root[indices] + tree[indices], mask=~is_hot[indices]
                ),
            }
            return pa.record_batch(
                columns | {"population": bucket_sizes[indices], "size": size[indices]}
            )

        for offset in range(1, LEAF_SIZE):
            left_indices = np.flatnonzero(
                (bucket_ids[offset:] == bucket_ids[:-offset]) & ~is_hot[offset:]
            )
            yield build_batch(
                left_indices,
                left_indices + offset,
                np.full(len(left_indices), ROOT_DEPTH),
            )

        leaf_depth = ROOT_DEPTH + sum(
            _run_ids_and_lengths(prefix_lengths >= d)[1] > LEAF_SIZE
            for d in range(ROOT_DEPTH, _MAX_DEPTH)
        )
        hot_indices = np.flatnonzero(is_hot)
        prev_depth = np.concatenate([[0], prefix_lengths])[hot_indices]
        next_depth = np.concatenate([prefix_lengths, [0]])[hot_indices]
        depths = np.maximum(prev_depth, next_depth) * (
            np.maximum(prev_depth, next_depth) >= leaf_depth[hot_indices]
        )
        yield build_batch(
            hot_indices,
            hot_indices + np.where(next_depth >= prev_depth, 1, -1) * (depths > 0),
            depths,
        )
