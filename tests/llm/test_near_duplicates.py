"""The LSH forest and its exact follow-up pass yield the same connected components as an all-pairs comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

from skyledger.llm import jobs, near_duplicates
from skyledger.llm.lsh_forest import forest_candidates, compute_minhash_signatures
from skyledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from skyledger.llm.words import NON_SPACE, shingles, split_words
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    ASCII_LOWER,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
)


def cluster_duplicates_brute_force(texts, width):
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER)) for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(labels[:], 2):
        if (
            labels[a] != labels[b]
            and shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def groups(spark, rows, **options):
    return (
        find_near_duplicates(documents(spark, rows), **options)
        .drop("text_hash")
        .collect()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], [f"new{rng.random()}"]]
        )
    return " ".join(words)


def make_overlapping_texts():
    """Generate variants of an omitted base text, a chain of successive edits, and short texts sharing long boilerplate."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text("original", 150), rng.randint(1, 7), rng)
        for _ in range(200)
    ] + [generate_text("chain", 120)]
    for _ in range(60):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    texts += [
        f"{generate_text('notice', 80)} {generate_text(seed, rng.randint(4, 40))}"
        for seed in range(150)
    ]
    rng.shuffle(texts)
    return texts


def test_dense_clusters_match_brute_force(spark):
    texts = make_overlapping_texts()
    assert sorted(
        map(tuple, groups(spark, enumerate(texts), shingle_words=4))
    ) == cluster_duplicates_brute_force(texts, 4)


def test_components_are_independent_of_lsh_candidate_selection(spark, monkeypatch):
    def sample_candidates(nodes, similarity):
        return forest_candidates(nodes, similarity)[0].filter(
            F.xxhash64("a", "b") % 10 == 0
        ), nodes.select("node")

    monkeypatch.setattr(near_duplicates, "forest_candidates", sample_candidates)
    texts = make_overlapping_texts()
    assert sorted(
        map(tuple, groups(spark, enumerate(texts)))
    ) == cluster_duplicates_brute_force(texts, 5)


def test_cluster_spanning_tasks_and_threshold_boundary_match_brute_force(
    spark, at_scale
):
    rng = random.Random(2)
    unique_words = [f"w{i}" for i in range(200)]
    texts = [" ".join(unique_words[:size]) for size in (104, 84, 67)] + [
        "a b",
        "A\tb ",
        "b a",
        "é",
        "É",
    ]
    texts += [generate_text("hot", 100)] * 150 + [
        apply_random_edits(generate_text("hot", 100), rng.randint(1, 3), rng)
        for _ in range(150)
    ]
    rows = sorted(map(tuple, groups(spark, enumerate(texts))))
    assert rows == cluster_duplicates_brute_force(texts, 5)
    assert rows[:5] == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 63, 2, True),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]


def test_candidate_count_is_linear_in_cluster_size(spark):
    words = split_words(
        pa.array([f"{generate_text('hot', 200)} {i}" for i in range(1500)]), NON_SPACE
    )
    signatures = compute_minhash_signatures(
        [shingles(hashes, 5) for hashes in words.by_text()]
    )
    nodes = spark.createDataFrame(
        pa.table(
            {"node": range(1500), "size": [197] * 1500, "signature": list(signatures)}
        )
    )
    pairs, dense_nodes = forest_candidates(nodes, 0.8)
    assert dense_nodes.count() == 1500 and pairs.count() <= 4 * 1500


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (9100, ""),
        (9101, generate_text("long", 120_000)),
        (None, generate_text("twice", 60)),
        (9102, generate_text("other", 60)),
    ]
    result = groups(spark, rows)
    assert (
        len(result) == len(rows)
        and (9000, 0, 9000, True) in result
        and (None, 56, None, True) in result
    )
    dropped = [(row.doc_id, row.component_id) for row in result if not row.kept]
    assert sort_rows(dropped) == [(9101, 9007), (9102, 9051), (None, 9050)]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        documents(spark, {*make_edge_case_rows(), (9100, "")}),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.duplicate_groups(spark, medium_dir),
        run_corpus_sql(jobs.DUPLICATE_GROUPS_SQL, medium_dir),
    )
