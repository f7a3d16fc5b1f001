"""Connected components, PageRank and shortest paths. Intermediate results are staged to truncate lineage."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    salted_join,
    get_task_count,
)
from skyledger.schemas import LONG, build_schema
from skyledger.session import SHUFFLE_PARTITIONS, overridden, pickle_by_value
from skyledger.workspace import stage

_PATH_CHECKPOINT_INTERVAL = 4
_RANK_CHECKPOINT_INTERVAL = 10
_LINKS_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a representative node as its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node is merged into the
    lowest-hash node known to be connected to it, which shrinks any graph, including chains, by a constant
    factor per iteration. Connectivity is resolved across a whole batch of edges, not just direct neighbours.
    """
    node_type = edges.schema["a"].dataType
    contractions = []
    edges = stage(edges.distinct(), "edges")
    while not contractions or not edges.isEmpty():
        ranked = edges.select(
            "a",
            "b",
            *(
                F.xxhash64(endpoint, F.lit(len(contractions))).alias(f"rank_{endpoint}")
                for endpoint in "ab"
            ),
        )
        local_labels = ranked.mapInPandas(
            pickle_by_value(_label_local_components),
            build_schema(node=node_type, target=node_type, rank=LONG),
        )
        contractions.append(
            stage(
                local_labels.groupBy("node").agg(
                    F.min_by("target", "rank").alias("component")
                ),
                "moves",
            )
        )
        relabelled = _relabel(
            _relabel(edges, "a", contractions[-1], edges), "b", contractions[-1], edges
        ).where(F.col("a") != F.col("b"))
        edges = stage(
            relabelled.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct(),
            "edges",
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = stage(
            _relabel(contraction, "component", labels, contraction), "components"
        )
    return labels


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from weighted links (``source``, ``target``, ``weight``).

    Scores are the normalised solution of mass = 1 + damping * inflow; redistributing the mass of
    dangling nodes uniformly would only scale that solution. ``links`` is read several times and should
    be materialised.
    """
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("outflow"))
    damped_links = links.join(out_weights, "source").select(
        "source", "target", damping * F.col("weight") / F.col("outflow")
    )
    linked_nodes = links.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    self_loops = linked_nodes.select("node", "node", F.lit(0.0))
    transitions = stage(
        damped_links.union(self_loops).toDF("source", "target", "share"), "link-shares"
    )
    # There are many similar iterations, so disable AQE and use a fixed plan sized for the graph.
    num_partitions = min(
        transitions.count() // _LINKS_PER_TASK + 1, get_task_count(links.sparkSession)
    )
    fixed_plan_conf = {
        SHUFFLE_PARTITIONS: str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
    }
    hot_keys = find_hot_keys(transitions, ["source"])
    transitions = broadcast_if_small(transitions)

    mass = linked_nodes.withColumn("mass", F.lit(1.0))
    error = math.inf
    while error > tolerance:
        mass_history = mass.select("node", F.array("mass").alias("masses"))
        for _ in range(_RANK_CHECKPOINT_INTERVAL):
            mass_history = _propagate_mass(mass_history, transitions, hot_keys)
        with overridden(links.sparkSession, fixed_plan_conf):
            mass, error = _extrapolate_mass(stage(mass_history, "masses"))
    mass = nodes.join(mass, "node", "left").select(
        "node", F.coalesce("mass", F.lit(1.0)).alias("mass")
    )
    return mass.select(
        "node", (F.col("mass") / mass.agg(F.sum("mass")).scalar()).alias("score")
    )


def shortest_paths(legs: DataFrame) -> DataFrame:
    """Compute ``min_legs`` and ``min_km`` for all pairs connected by legs (``origin``, ``destination``, ``km``).

    Paths stay partitioned by origin, so extending them needs no shuffle as long as the legs can be
    broadcast. Zero-length self-loops carry the current best path into the next iteration.
    """
    path_key = ["origin", "destination"]
    paths = stage(
        legs.select(*path_key, F.lit(1).alias("min_legs"), F.col("km").alias("min_km")),
        "paths",
    )
    self_loops = paths.select("destination", "destination", F.lit(0), F.lit(0.0))
    edges = stage(
        paths.union(self_loops).toDF("via", "destination", "legs", "km").distinct(),
        "steps",
    )
    edges = broadcast_if_small(edges)
    while True:
        paths = paths.repartition(get_task_count(legs.sparkSession), "origin")
        for _ in range(_PATH_CHECKPOINT_INTERVAL):
            paths = (
                paths.withColumnRenamed("destination", "via")
                .join(edges, "via")
                .where(F.col("origin") != F.col("destination"))
                .groupBy(*path_key)
                .agg(
                    F.min(F.col("min_legs") + F.col("legs")).alias("min_legs"),
                    F.min(F.col("min_km") + F.col("km")).alias("min_km"),
                    F.min(F.when(F.col("legs") == 0, F.col("min_km"))).alias(
                        "km_before"
                    ),
                )
            )
        paths = stage(paths, "paths")
        if paths.where(~F.col("min_km").eqNullSafe(F.col("km_before"))).isEmpty():
            return paths.drop("km_before")


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` of a two-column DataFrame with their labels. Detect hot keys in ``staged_df``."""
    (other_column,) = set(df.columns) - {column}
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    labelled = salted_join(
        df,
        lookup,
        [column],
        find_hot_keys(staged_df, [column]),
        spread_by=other_column,
        how="left",
    )
    return labelled.withColumn(column, F.coalesce("label", column)).select(*df.columns)


def _label_local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node of its component within each batch of edges, using union-find."""
    for batch in batches:
        endpoint_codes, nodes = pd.factorize(pd.concat([batch["a"], batch["b"]]))
        ranks = np.empty(len(nodes), dtype=np.int64)
        ranks[endpoint_codes] = np.concatenate([batch["rank_a"], batch["rank_b"]])
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[endpoint_codes], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pd.DataFrame(
            {
                "node": nodes[rank_order],
                "target": nodes[rank_order[root]],
                "rank": ranks[rank_order[root]],
            }
        )


def _propagate_mass(
    mass_history: DataFrame, transitions: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Append one PageRank iteration to each node's ``masses``. Self-loops preserve the earlier values."""
    contributions = salted_join(
        transitions,
        mass_history.withColumnRenamed("node", "source"),
        ["source"],
        hot_keys,
        spread_by="target",
    )
    history_sql = "max(if(source = target, masses, NULL))"
    next_mass_sql = "1 + sum(element_at(masses, -1) * share)"
    return contributions.groupBy(F.col("target").alias("node")).agg(
        F.expr(f"array_append({history_sql}, {next_mass_sql}) AS masses")
    )


def _extrapolate_mass(mass_history: DataFrame) -> tuple[DataFrame, float]:
    """Estimate the converged ``mass`` of each node and return it with the relative residual.

    Reduced-rank extrapolation finds the linear combination of iterates that minimises the residual.
    If it does not improve on the last iterate, that iterate is used instead, which guarantees convergence.
    """
    num_iterations = _RANK_CHECKPOINT_INTERVAL
    previous = F.slice("masses", 1, num_iterations)
    current = F.slice("masses", 2, num_iterations)
    mass_history = mass_history.select(
        "node",
        current.alias("masses"),
        F.zip_with(current, previous, lambda a, b: a - b).alias("moves"),
    )
    outer_product = F.flatten(
        F.transform("moves", lambda a: F.transform("moves", lambda b: a * b))
    )
    gram = np.zeros((num_iterations, num_iterations))
    for flat_index, value in (
        mass_history.select(F.posexplode(outer_product))
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        gram.flat[flat_index] = value
    scale = np.sqrt(gram.diagonal()) + 1e-30
    coefficients = (
        np.linalg.solve(
            gram / np.outer(scale, scale) + 1e-14 * np.eye(num_iterations), 1 / scale
        )
        / scale
    )

    def weighted_sum(column: str, weights: np.ndarray) -> Column:
        return F.expr(
            " + ".join(
                f"{column}[{step}] * {weight:.17e}D"
                for step, weight in enumerate(weights)
            )
        )

    candidate_weights = [np.eye(num_iterations)[-1], coefficients / coefficients.sum()]
    residual_exprs = (
        F.sum(F.abs(weighted_sum("moves", weights))) / F.sum(F.element_at("masses", -1))
        for weights in candidate_weights
    )
    errors = [error or 0.0 for error in mass_history.agg(*residual_exprs).first()]
    return mass_history.select(
        "node",
        weighted_sum("masses", candidate_weights[np.argmin(errors)]).alias("mass"),
    ), min(errors)
