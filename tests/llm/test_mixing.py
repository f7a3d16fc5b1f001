"""Every prefix of a mixture is within one block of the target weights."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm import jobs
from skyledger.llm.fair_slots import Block, earliest_deadline_first
from skyledger.llm.mixing import (
    Sources,
    mix_documents,
    plan_mixture,
    compute_temperature_weights,
)
from skyledger.session import SHUFFLE_PARTITIONS, overridden
from tests.llm.corpus import documents, make_edge_case_rows


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(doc_id, "text", None, source) for doc_id, source in enumerate(sources)]
    )


def assert_proportional_order(order, weights):
    slot_counts = Counter()
    for prefix_length, source in enumerate(order, 1):
        slot_counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(
                    slot_counts[name]
                    - prefix_length * Fraction(weight) / sum(weights.values())
                )
                < 1
            )


def schedule_one_cycle(shares):
    cycle_length = sum(shares)
    blocks = [
        Block(
            -(-(block_index + 1) * cycle_length // share),
            source,
            block_index,
            block_index * cycle_length // share,
        )
        for source, share in enumerate(shares)
        for block_index in range(share)
    ]
    return earliest_deadline_first(blocks, range(cycle_length))


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=8).filter(any))
def test_cycle_fills_all_slots_proportionally(shares):
    source_by_slot = {
        slot: block.stream for block, slot in schedule_one_cycle(shares).items()
    }
    assert_proportional_order(
        [source_by_slot[slot] for slot in range(sum(shares))], dict(enumerate(shares))
    )


def test_dominant_source_is_downsampled_to_its_weight(spark, at_scale):
    docs = make_corpus(spark, {"web": 900, "books": 121, None: 100, "spam": 30})
    weights = {"web": 5, "books": 3, None: 2}
    plan = plan_mixture(
        docs, {"web": 0.25, "books": 0.15, None: 0.1, "absent": 0.5}
    ).collect()
    selected = [row for row in plan if row.selected]
    source_by_slot = {row.slot: row.source for row in selected}
    assert_proportional_order(
        [source_by_slot[slot] for slot in range(len(source_by_slot))], weights
    )
    assert Counter(row.source for row in selected) == {
        "web": 212,
        "books": 121,
        None: 84,
    }
    assert all(row.release <= row.slot < row.deadline for row in selected)
    assert len({row.position for row in selected}) == len(selected)
    assert len({row.doc_id for row in plan}) == len(plan) == 1151
    assert {(row.weight, row.position) for row in plan if row.source == "spam"} == {
        (0.0, None)
    }
    with overridden(spark, {SHUFFLE_PARTITIONS: "9"}):
        assert set(plan_mixture(docs.repartition(3), weights).collect()) == set(plan)


def test_scheduling_by_slot_range_matches_single_pass(spark, at_scale):
    shares = [1, 1201, 2, 397, 3, 1, 211, *range(1, 30), 5, 5, 1]
    weights = {f"{source:02}": share for source, share in enumerate(shares)}
    plan = (
        plan_mixture(make_corpus(spark, weights), weights, block_rows=1)
        .orderBy("slot")
        .collect()
    )
    expected = {
        (block.stream, block.turn): slot
        for block, slot in schedule_one_cycle(shares).items()
    }
    assert {(int(row.source), row.block): row.slot for row in plan} == expected
    assert_proportional_order([row.source for row in plan], weights)


def test_long_cycle_retains_tiny_source_and_final_blocks(spark):
    sizes = {"tiny": 1, "books": 20_002, "web": 70_000}
    id_col = F.col("id")
    source = F.when(id_col < 1, "tiny").when(id_col < 20_003, "books").otherwise("web")
    docs = spark.range(90_003).select(id_col.alias("doc_id"), source.alias("source"))
    selected = (
        plan_mixture(docs, sizes, block_rows=1)
        .filter("selected")
        .orderBy("slot")
        .collect()
    )
    assert Counter(row.source for row in selected) == sizes
    assert all(
        row.release <= row.slot == slot < row.deadline
        for slot, row in enumerate(selected)
    )


def test_any_positive_weight_gets_slots_and_unlisted_sources_share_a_weight(spark):
    docs = make_corpus(spark, {"web": 40, "rare": 2, "a": 5, "b": 5})
    weights = {"web": 2**0.5, "rare": 1e-9}
    plan = plan_mixture(docs, weights | {Sources.OTHERS: 1 / 3}, block_rows=1).collect()
    assert len({row.position for row in plan}) == 52 and all(
        row.release <= row.slot < row.deadline for row in plan
    )
    assert sorted(row.block for row in plan if row.source not in weights) == list(
        range(10)
    )


def test_small_source_is_upsampled_across_epochs(spark):
    docs = make_corpus(spark, {"rare": 3, "web": 50})
    mixed = mix_documents(docs, {"rare": 1, "web": 1}, block_rows=1, epochs=2)
    rows = mixed.collect()
    assert (
        mixed.columns == docs.columns
        and [row.source for row in rows] == ["rare", "web"] * 6
    )
    assert (
        sorted(row.doc_id for row in rows[::2]) == [0, 0, 1, 1, 2, 2]
        and len(set(rows[1::2])) == 6
    )


def test_temperature_weights_downsample_large_sources_and_weight_small_ones_individually(
    spark,
):
    hosts = {f"host {i}": 1 for i in range(20)}
    docs = make_corpus(spark, {"web": 400, "a": 30, "b": 30, "c": 20} | hosts)
    weights = compute_temperature_weights(docs, block_rows=1)
    # The mean source size is 500 / 24 documents; larger sources are capped at sqrt(size * mean).
    expected = {"web": 92, "a": 25, "b": 25, "c": 20} | hosts
    assert dict(weights.collect()) == expected
    selected_counts = (
        plan_mixture(docs, weights, block_rows=1)
        .filter("selected")
        .groupBy("source")
        .count()
    )
    # The next cycle schedules web, web, a, web, b, web before c is exhausted.
    assert dict(selected_counts.collect()) == expected | {
        "web": 92 + 4,
        "a": 25 + 1,
        "b": 25 + 1,
    }


def test_long_tail_of_small_sources_is_fully_selected(spark):
    tail_sizes = {f"host {i}": 5 for i in range(2000)}
    docs = make_corpus(spark, {"web": 5000} | tail_sizes)
    selected = (
        plan_mixture(docs, compute_temperature_weights(docs))
        .filter("selected")
        .collect()
    )
    assert Counter(row.source for row in selected) == {"web": 50 * 4} | tail_sizes
    # Each cycle has 49 slots for web and 2 per host. Web also gets the first slot of the next cycle.
    assert {
        (row.release, row.deadline) for row in selected if row.source in tail_sizes
    } == {(0, 2025), (2024, 4049)}
    assert all(row.release <= row.slot < row.deadline for row in selected)


def test_weights_dataframe_matches_mapping_and_is_validated(spark, at_scale):
    docs = make_corpus(spark, {"web": 90, "": 21, None: 20, "spam": 3, "unlisted": 2})
    weights = {"web": 5, "": 2, None: 2, "spam": 0, "absent": 7}
    schema = "source string, weight long"
    weights_df = spark.createDataFrame(list(weights.items()), schema)
    assert set(plan_mixture(docs, weights_df).collect()) == set(
        plan_mixture(docs, weights).collect()
    )
    for rows in [("web", -1)], [("web", None)], [("web", 1), ("web", 2)]:
        with pytest.raises(ValueError):
            plan_mixture(docs, spark.createDataFrame(rows, schema))


def test_sources_below_mean_size_are_fully_selected(spark):
    docs = make_corpus(
        spark, {"web": 240, "books": 30, "news": 29, None: 6, "single": 1}
    )
    unselected = plan_mixture(docs, compute_temperature_weights(docs)).filter(
        "NOT selected"
    )
    assert {row.source for row in unselected.collect()} == {"web"}


def test_handles_edge_case_rows_empty_input_and_invalid_weights(spark):
    docs = documents(spark, make_edge_case_rows())
    empty_docs = documents(spark, [])
    assert plan_mixture(docs, {None: 1}).count() == len(
        {row[0] for row in make_edge_case_rows()}
    )
    assert mix_documents(docs, compute_temperature_weights(docs)).count() == len(
        make_edge_case_rows()
    )
    assert (
        mix_documents(empty_docs, compute_temperature_weights(empty_docs)).count() == 0
    )
    with pytest.raises(ValueError):
        plan_mixture(docs, {None: -1})


def test_job_assigns_unique_position_to_every_document(spark, small_dir):
    plan = jobs.source_mixture(spark, small_dir).collect()
    assert (
        len({row.position for row in plan})
        == jobs.read_corpus_table(spark, small_dir, "documents").count()
    )
