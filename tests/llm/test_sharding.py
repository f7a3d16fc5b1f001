"""The lookup table is balanced and stable, and shard assignment requires no shuffle."""

from collections import Counter

import pytest

from skyledger.llm import jobs
from skyledger.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.comparing import get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table(range(100))
    assert set(Counter(table).values()) == {655, 656} and table == build_lookup_table(
        range(99, -1, -1)
    )


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(100))
    after = build_lookup_table([shard for shard in range(100) if shard != 40])
    assert sum(old not in (new, 40) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots",
    [([1, 2], 9), ([1, 1], 7), ([], 7), (range(8), 7), ([1], 2**31 - 1)],
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_edge_case_rows_are_sharded_by_slot_lookup(spark):
    docs = documents(spark, [*make_edge_case_rows(), (None, "another")])
    rows = assign_shards(docs, [3, 5, 8], slots=101).collect()
    table = build_lookup_table([3, 5, 8], 101)
    assert [row.text for row in rows] == [row.text for row in docs.collect()]
    assert all(row.shard == table[row.slot] for row in rows) and sorted(
        rows[0].asDict()
    ) == sorted(docs.columns)
    assert len({(row.doc_id, row.slot) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharded = assign_shards(
        documents(spark, [(doc_id, "text") for doc_id in range(2000)]), range(4)
    )
    row_counts = dict(write_shards(sharded, str(tmp_path / "full")).collect())
    assert sum(row_counts.values()) == 2000 and all(
        420 < count < 580 for count in row_counts.values()
    )
    expected = sharded.filter("shard = 2").count()
    assert (
        spark.read.parquet(str(tmp_path / "full" / "shard=2")).count()
        == row_counts[2]
        == expected
    )
    assert (
        write_shards(
            assign_shards(documents(spark, []), range(4)), str(tmp_path / "empty")
        ).count()
        == 0
    )


def test_job_broadcasts_lookup_table_without_shuffle(spark, small_dir):
    sharded = jobs.sharded_documents(spark, small_dir)
    plan = get_physical_plan(sharded)
    assert (
        plan.count("Exchange") == plan.count("BroadcastExchange") == 1
        and "Python" not in plan
        and "RDD" not in plan
    )
    expected = jobs.read_corpus_table(spark, small_dir, "documents").count()
    assert sharded.filter("shard BETWEEN 0 AND 255").count() == expected
