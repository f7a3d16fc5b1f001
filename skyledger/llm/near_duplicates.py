"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets are collapsed into one node, so exact duplicates add no further work.
2. An LSH forest generates candidate pairs of nodes, which are verified against their full sets.
3. In dense regions of the forest, caused by variants of one text or shared boilerplate, only a few
   candidates are generated per node. An exact search across the components found so far adds the rest.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import (
    document_join_condition,
    text_hash,
    with_text_udf_columns,
)
from skyledger.llm.lsh_forest import (
    forest_candidates,
    may_be_similar,
    compute_minhash_signatures,
)
from skyledger.llm.words import NON_SPACE, distinct, shingles, split_words
from skyledger.operators.graphs import connected_components
from skyledger.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from skyledger.workspace import stage


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingles are its sequences
    of ``shingle_words`` words; a shorter text forms a single shingle. Two documents share an edge if
    their Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the minimum id in
    the connected component, and the document with that id is kept.

    Every edge is verified on the full sets of 64-bit shingle hashes. At 80 percent, the false negative
    rate is 3 in 100,000 for pairs exactly at the threshold, and far lower for more similar pairs.

    A text that is null or has no words has an empty set and matches nothing. Each row is evaluated on
    its own text, even if its id is duplicated. A null id is the minimum only if the component has no
    other id. Other columns are ignored.
    """
    if shingle_words < 1 or not 70 <= min_percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the forest is sized for 70 to 100 percent"
        )
    docs = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    sketch_fn = partial(_compute_sketches, shingle_words)
    sketches = with_text_udf_columns(
        docs, sketch_fn, "size long, fingerprint binary, signature array<long>"
    )
    sketches = stage(sketches.drop("text"), "sketches")
    by_fingerprint = sketches.filter(F.col("size") > 0).groupBy(
        "fingerprint", "size", "signature"
    )
    nodes = by_fingerprint.agg(
        F.min("doc_id").alias("first_id"), F.min(_row_key()).alias("row_key")
    )
    nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    pairs, dense_nodes = forest_candidates(nodes, min_percent / 100)
    pairs = stage(
        _filter_candidate_pairs(stage(pairs, "neighbours"), nodes, min_percent),
        "candidates",
    )
    candidate_nodes = (
        pairs.select(F.explode(F.array("a", "b")).alias("node"))
        .union(dense_nodes)
        .distinct()
    )
    sets = stage(
        _shingle_sets_for_nodes(
            nodes.join(candidate_nodes, "node"), docs, shingle_words
        ),
        "sets",
    )
    components = connected_components(
        _verify_jaccard_similarity(pairs, sets, min_percent)
    )

    missed_pairs = stage(
        _find_cross_component_pairs(
            components, sets.join(dense_nodes, "node"), min_percent
        ),
        "overlooked",
    )
    if not missed_pairs.isEmpty():
        components = _merge_components(
            components,
            stage(_verify_jaccard_similarity(missed_pairs, sets, min_percent), "links"),
        )

    component_ids = stage(_assign_component_ids(nodes, components), "groups")
    component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return lookup_join(
        sketches, component_ids, ["fingerprint"], spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows of ``docs`` kept by ``find_near_duplicates``, unmodified and deduplicated by id and text."""
    result_counts = (
        find_near_duplicates(docs, **options)
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicates = stage(
        result_counts.filter(~F.col("kept") | (F.col("count") > 1)), "surplus"
    )
    unique = docs.join(
        broadcast_if_small(duplicates),
        document_join_condition(docs, duplicates),
        "left_anti",
    )
    kept_duplicates = duplicates.filter("kept")
    if kept_duplicates.isEmpty():
        return unique
    copies = docs.join(
        broadcast_if_small(kept_duplicates),
        document_join_condition(docs, kept_duplicates),
        "left_semi",
    )
    return unique.union(
        copies.groupBy("doc_id", text_hash())
        .agg(F.first(F.struct("*")).alias("row"))
        .select("row.*")
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text_hash")


def _build_shingle_sets(
    width: int, texts: pa.Array
) -> tuple[list[np.ndarray], list[bytes]]:
    """Return each text's sorted shingle set and the set's 128-bit fingerprint."""
    words_by_text = split_words(texts, NON_SPACE).by_text()
    sets = [
        distinct(shingles(words, max(min(width, len(words)), 1))).view(np.int64)
        for words in words_by_text
    ]
    return sets, [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]


def _compute_sketches(
    width: int, texts: pa.Array
) -> tuple[list[int], list[bytes], list[np.ndarray]]:
    sets, fingerprints = _build_shingle_sets(width, texts)
    return list(map(len, sets)), fingerprints, list(compute_minhash_signatures(sets))


def _shingle_sets_for_nodes(nodes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Recompute ``shingles`` per ``node``. Most documents have no near duplicate, so only candidate sets are stored."""
    node_keys = stage(
        nodes.select("row_key", "node", F.col("fingerprint").alias("expected")),
        "wanted",
    )
    texts = docs.withColumn("row_key", _row_key()).join(
        broadcast_if_small(node_keys), "row_key"
    )
    texts = texts.select("node", "expected", "text").distinct()
    sets = with_text_udf_columns(
        texts,
        partial(_build_shingle_sets, width),
        "shingles array<long>, fingerprint binary",
    )
    return sets.select(
        "node",
        F.when(F.col("fingerprint") == F.col("expected"), F.col("shingles")).alias(
            "shingles"
        ),
    )


def _join_node_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join ``attributes`` to both nodes of staged ``pairs``, with salting because hub nodes skew the join."""
    joined = pairs
    for side, other_side in "ab", "ba":
        renamed = attributes.toDF(
            *(
                side if name == "node" else f"{name}_{side}"
                for name in attributes.columns
            )
        )
        joined = salted_join(
            joined, renamed, [side], find_hot_keys(pairs, [side]), spread_by=other_side
        )
    return joined


def _filter_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, min_percent: int
) -> DataFrame:
    size_filter = 100 * F.least("size_a", "size_b") >= min_percent * F.greatest(
        "size_a", "size_b"
    )
    signature_filter = may_be_similar(
        F.col("signature_a"), F.col("signature_b"), min_percent / 100
    )
    enriched_pairs = _join_node_attributes(
        pairs, nodes.select("node", "size", "signature")
    )
    return enriched_pairs.filter(size_filter & signature_filter).select("a", "b")


def _verify_jaccard_similarity(
    pairs: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    size_sum = F.size("shingles_a").cast("long") + F.size("shingles_b")
    return (
        _join_node_attributes(pairs, sets)
        .filter((100 + min_percent) * overlap >= min_percent * size_sum)
        .select("a", "b")
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        components
        if edges.isEmpty()
        else connected_components(components.toDF("a", "b").union(edges))
    )


def _find_cross_component_pairs(
    components: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return candidate pairs that cover every edge between ``sets`` in different components.

    Pairs within a shingle's largest component are never generated, and nodes that cannot match any node
    with that shingle are pruned before the join, so the cost is linear for a large cluster of duplicates.
    """
    prefixes = stage(_select_prefix_shingles(components, sets, min_percent), "prefixes")
    is_non_main = F.col("component") != F.col("main")
    size_bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("smallest"),
        F.max("room").alias("roomiest"),
        F.max(F.when(is_non_main, F.col("room"))).alias("roomiest_outsider"),
    )
    size_bounds = stage(
        size_bounds.filter(F.col("roomiest_outsider") >= F.col("smallest")), "limits"
    )
    max_size = F.when(is_non_main, F.col("roomiest")).otherwise(
        F.col("roomiest_outsider")
    )
    eligible = lookup_join(prefixes, size_bounds, ["shingle"], spread_by="node")
    eligible = stage(
        eligible.filter(
            (F.col("room") >= F.col("smallest")) & (F.col("size") <= max_size)
        ),
        "hopeful",
    )

    columns = ["shingle", "node", "component", "size", "room"]
    non_main = (
        eligible.filter(is_non_main)
        .select(*columns)
        .toDF("shingle", "b", "component_b", "size_b", "room_b")
    )
    pairs = salted_join(
        eligible.select(*columns),
        non_main,
        ["shingle"],
        find_hot_keys(eligible, ["shingle"]),
        "node",
    )
    size_filter = (F.col("size") <= F.col("room_b")) & (
        F.col("size_b") <= F.col("room")
    )
    pairs = pairs.filter((F.col("component") != F.col("component_b")) & size_filter)
    return pairs.select(
        F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")
    ).distinct()


def _select_prefix_shingles(
    components: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Select shingles that could be the rarest a node shares with a match in another component (prefix filtering).

    The overlap is then limited to that shingle and the more frequent ones. ``room`` is the largest set size
    that can still match with that overlap. ``main`` is the component in which the shingle is most frequent.
    """
    labelled = sets.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    tokens = labelled.withColumn("size", F.size("shingles"))
    tokens = tokens.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = tokens.groupBy("shingle", "component").count().groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        F.sum("count").alias("frequency"),
        F.max_by("component", "count").alias("main"),
        F.count("*").alias("holders"),
    )
    shared_shingles = stage(
        shingle_stats.filter(F.col("holders") > 1).drop("holders"), "shared-shingles"
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle"))
        .cast("long")
    )
    return (
        lookup_join(tokens, shared_shingles, ["shingle"], spread_by="node")
        .withColumn(
            "room",
            F.floor(max_overlap * (100 + min_percent) / min_percent) - F.col("size"),
        )
        .filter(100 * F.col("room") >= min_percent * F.col("size").cast("long"))
        .select("shingle", "node", "component", "main", "size", "room")
    )


def _assign_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``fingerprint`` to its ``component_id``, the minimum document id in its component."""
    members = stage(
        nodes.select("node", "fingerprint", "first_id").join(
            components, "node", "left"
        ),
        "members",
    )
    connected = members.filter(F.col("component").isNotNull())
    min_ids = stage(
        connected.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "smallest",
    )
    singletons = members.filter(F.col("component").isNull()).select(
        "fingerprint", "first_id"
    )
    labelled = lookup_join(connected, min_ids, ["component"], spread_by="node")
    return labelled.select("fingerprint", "component_id").union(singletons)
