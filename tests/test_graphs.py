"""Tests that compare the graph jobs with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyledger.operators.graphs import connected_components, page_rank
from skyledger.plans import networks
from tests import sphere
from tests.building import collect_sorted_rows, stored


def compute_exact_page_rank(weights: np.ndarray, damping: float) -> np.ndarray:
    num_nodes = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )


def compute_all_pairs_shortest_paths(distances: np.ndarray) -> np.ndarray:
    for via in range(len(distances)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return distances


def load_airports_and_routes(
    data_dir: str,
) -> tuple[list[dict], list[tuple[int, int, dict]]]:
    """Return airports sorted by code, and (origin index, destination index, report) for reports between distinct known airports."""
    airports = stored(data_dir, "airports").sort_by("code").to_pylist()
    index_by_code = {airport["code"]: index for index, airport in enumerate(airports)}
    history = stored(data_dir, "flight_history").to_pylist()
    routes = (
        (index_by_code.get(row["origin"]), index_by_code.get(row["destination"]), row)
        for row in history
    )
    return airports, [
        (src, dst, row)
        for src, dst, row in routes
        if src is not None and dst is not None and src != dst
    ]


def test_connected_components_of_chain_star_pairs_and_singletons(spark, at_scale):
    node_ids = random.Random(4).sample(range(10_000), 700)
    chain = node_ids[:300]
    star = node_ids[300:600]
    pairs = node_ids[600:698]
    singletons = node_ids[698:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(pairs[::2], pairs[1::2]), *zip(singletons, singletons)]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        nodes_by_component[component].append(node)
    expected = [chain, star, *zip(pairs[::2], pairs[1::2]), *zip(singletons)]
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_page_rank_on_graph_too_large_to_broadcast(spark, at_scale):
    weights = np.array([[0, 3, 1, 0], [1, 0, 5, 0], [0, 0, 0, 0], [0, 0, 0, 0]])
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    edges = spark.createDataFrame(edges, "source long, target long, weight long")
    scores = collect_sorted_rows(
        page_rank(spark.range(4).toDF("node"), edges, damping=0.2, tolerance=1e-7)
    )
    assert [score for _, score in scores] == pytest.approx(
        compute_exact_page_rank(weights, 0.2), abs=1e-7
    )


def test_page_rank_converges_on_cycles_of_different_lengths(spark):
    edges = [
        (0, 1),
        (1, 2),
        (2, 1),
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
        (6, 3),
        (0, 7),
        (7, 7),
    ]
    weights = np.zeros((8, 8))
    weights[tuple(zip(*edges))] = 1
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in edges], "source long, target long, weight long"
    )
    scores = collect_sorted_rows(page_rank(spark.range(8).toDF("node"), edges_df))
    assert [score for _, score in scores] == pytest.approx(
        compute_exact_page_rank(weights, 0.85), abs=1e-10
    )


def test_airport_rank_matches_exact_page_rank(spark, any_dir):
    airports, routes = load_airports_and_routes(any_dir)
    valid_routes = (
        route
        for route in routes
        if route[2]["flight_id"] is not None and route[2]["event_time"]
    )
    flights = {
        (src, dst, row["flight_id"], row["event_time"].date())
        for src, dst, row in valid_routes
    }
    weights = np.zeros((len(airports),) * 2)
    for edge, weight in Counter(flight[:2] for flight in flights).items():
        weights[edge] = weight
    scores = (
        pytest.approx(score, abs=1e-10)
        for score in compute_exact_page_rank(weights, 0.85)
    )
    expected = zip(
        (airport["code"] for airport in airports),
        weights.sum(axis=1),
        weights.sum(axis=0),
        scores,
    )
    assert collect_sorted_rows(networks.airport_rank(spark, any_dir)) == list(expected)


def test_airport_connections_match_all_pairs_shortest_paths(spark, any_dir):
    airports, routes = load_airports_and_routes(any_dir)
    legs, km = np.full((2, len(airports), len(airports)), np.inf)
    for src, dst in {route[:2] for route in routes}:
        legs[src, dst] = 1
        km[src, dst] = sphere.km(
            *(
                (airports[endpoint]["latitude"], airports[endpoint]["longitude"])
                for endpoint in (src, dst)
            )
        )
    legs, km = compute_all_pairs_shortest_paths(legs), compute_all_pairs_shortest_paths(
        km
    )
    assert collect_sorted_rows(networks.airport_connections(spark, any_dir)) == [
        (
            airports[src]["code"],
            airports[dst]["code"],
            legs[src, dst],
            pytest.approx(km[src, dst], abs=1e-6),
        )
        for src, dst in zip(*np.isfinite(legs).nonzero())
        if src != dst
    ]
