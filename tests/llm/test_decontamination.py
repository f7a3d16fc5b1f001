"""Tests that the prefix-filtered decontamination join matches a brute-force sliding window comparison."""

import random
import re

import pyarrow as pa
import pytest

from skyledger.llm import jobs
from skyledger.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    ASCII_LOWER,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
    table,
)

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
QUESTION = "Which of these ten words comes last in this made up question?"


def found(spark, docs, items, **options):
    rows = find_contamination(
        documents(spark, docs), table(spark, ITEMS_SCHEMA, items), **options
    ).collect()
    return sort_rows(
        (r.doc_id, r.n_words, r.n_hit, list(map(tuple, r.spans)), r.item_ids)
        for r in rows
    )


def find_contamination_brute_force(
    text, items, window_words, shingle_words, min_containment
):
    def tokenize(value):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", value.translate(ASCII_LOWER)
        )

    words, hit_positions, item_ids = tokenize(text), set(), set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(window_words, len(item_words))
        shingles = [
            slice(i, i + shingle_words) for i in range(max(size - shingle_words, 0) + 1)
        ]
        for window in (
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ):
            for start in range(len(words) - size + 1):
                if sum(
                    words[start : start + size][s] == window[s] for s in shingles
                ) >= min_containment * len(shingles):
                    hit_positions |= set(range(start, start + size))
                    item_ids.add(item_id)
    spans = zip(
        sorted(i for i in hit_positions if i - 1 not in hit_positions),
        sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions),
    )
    return len(words), len(hit_positions), list(spans), sorted(item_ids)


@pytest.mark.parametrize("length, width, share", [(6, 3, 1.0), (9, 2, 0.75)])
def test_matches_brute_force_on_small_vocabulary(spark, at_scale, length, width, share):
    rng = random.Random(length)

    def generate_random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É"]) + rng.choice([" ", ", ", "_"])
            for _ in range(num_words)
        )

    items = list(enumerate(map(generate_random_text, [0, 2, 3, 4, 6, 9, 14, 25, 40])))
    docs = [
        (doc_id, generate_random_text(rng.randrange(70))) for doc_id in range(60)
    ] + [(99, items[-1][1])]
    expected = sort_rows(
        (doc_id, *find_contamination_brute_force(text, items, length, width, share))
        for doc_id, text in docs
    )
    assert (
        found(
            spark,
            docs,
            items,
            window_words=length,
            shingle_words=width,
            min_containment=share,
        )
        == expected
    )


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (10, QUESTION),
        (10, QUESTION),
        (9, QUESTION.upper()),
        (3, "ONE!"),
        (4, None),
        (5, "?!"),
        (None, "12 34"),
    ]
    question_prefix = " ".join(QUESTION.split()[:9])
    docs = [
        *make_edge_case_rows(),
        (1, f"{generate_text(1, 100_000)} {QUESTION}"),
        (2, question_prefix),
        (3, " ".join(QUESTION.split()[9:])),
    ]
    rows = found(spark, docs, items)
    assert len(rows) == len(docs)
    assert [row for row in rows if row[2]] == [
        (1, 100_012, 12, [(100_000, 100_012)], [9, 10]),
        (9003, 2, 2, [(0, 2)], []),
        (9004, 1, 1, [(0, 1)], [3]),
    ]
    assert (9000, 0, 0, [], []) in rows and (None, 60, 0, [], []) in rows


def test_handles_empty_tables(spark):
    assert found(spark, [], [(1, QUESTION)]) == []
    assert found(spark, [(1, QUESTION)], []) == [(1, 12, 0, [], [])]


def test_drops_only_contaminated_rows(spark):
    clean_rows = [
        (1, "harmless"),
        (None, "fine"),
        (2, None),
        (3, "twice"),
        (3, "twice"),
    ]
    decontaminated_df = drop_contaminated(
        documents(spark, [(1, QUESTION), (None, QUESTION), *clean_rows]),
        table(spark, ITEMS_SCHEMA, [(1, QUESTION)]),
    )
    assert_same_rows(decontaminated_df, documents(spark, clean_rows))


def test_benchmark_overlap_job_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(jobs.BENCHMARK_OVERLAP_SQL, medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_overlap(spark, medium_dir), expected)
