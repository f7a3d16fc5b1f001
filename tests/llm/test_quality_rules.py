"""Quality metrics match a Python reference, and the likelihood ratio separates low-quality text from trusted text."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm import jobs
from skyledger.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.comparing import get_physical_plan
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_metrics_brute_force(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeat_words, len(words) < 50 or 2 * n_repeat_words > len(words)


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "A ",
        "b ",
        "#😀 ",
        "<|>",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\0",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(150))))
        for doc_id in range(300)
    ] + make_edge_case_rows()
    unique_words = [f"w{i}" for i in range(26)]
    rows += [
        (500, " ".join(["a"] * 25 + unique_words[:25])),
        (501, " ".join(["a"] * 26 + unique_words[:25])),
        (502, "a a a a"),
    ]
    metrics = (
        apply_quality_rules(documents(spark, rows), [0])
        .select(*METRIC_COLUMNS)
        .collect()
    )
    assert sort_rows(metrics) == sort_rows(
        (doc_id, *compute_metrics_brute_force(text or "")) for doc_id, text in rows
    )


def test_log_ratio_is_mean_of_smoothed_ngram_log_ratios(spark):
    # Each text has four n-grams, with no hash collisions. Raw counts have a pseudocount of 0.5; the prior is 2 per bucket.
    trusted_rows = [(1, "a b")] * 300
    low_quality_rows = [(2, "c!")] * 100
    num_buckets = 1000
    ratios = fit_log_ratios(
        documents(spark, trusted_rows + low_quality_rows),
        documents(spark, trusted_rows),
        num_buckets,
    )
    raw_prob = 300.5 / (1600 + 500)
    expected = {
        1: math.log((300 + 2000 * raw_prob) / 3200 / raw_prob),
        2: math.log(2000 / 3200),
        3: 0,
    }
    scored = apply_quality_rules(
        documents(spark, [trusted_rows[0], low_quality_rows[0], (3, None)]),
        ratios,
        min_words=0,
        min_log_ratio=0,
    )
    assert dict(scored.select("doc_id", "log_ratio").collect()) == pytest.approx(
        expected, abs=1e-4
    )
    assert sorted(row.doc_id for row in scored.filter("kept").collect()) == [1, 3]


def test_only_heuristic_rules_apply_without_trusted_text(spark):
    docs = documents(spark, [(1, generate_text(1, 80)), (2, "short")])
    empty_docs = documents(spark, [])
    assert (
        set(fit_log_ratios(empty_docs, empty_docs)) == {0}
        and apply_quality_rules(empty_docs, [0]).count() == 0
    )
    scored = apply_quality_rules(docs, fit_log_ratios(docs, empty_docs))
    assert dict(scored.select("doc_id", "kept").collect()) == {1: True, 2: False}


def test_filters_low_quality_documents_outside_trusted_set(spark, medium_dir):
    docs, labels = (
        jobs.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    trusted = docs.join(labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id")
    scored = apply_quality_rules(docs, fit_log_ratios(docs, trusted)).filter(
        "NOT base_failed AND doc_id % 2 = 1"
    )
    pass_rates = dict(
        scored.join(labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1


def test_job_computes_metrics_without_python_udfs(spark, small_dir):
    scored = jobs.quality_verdicts(spark, small_dir)
    docs = jobs.read_corpus_table(spark, small_dir, "documents")
    assert "Python" not in get_physical_plan(scored) and scored.columns == [
        *METRIC_COLUMNS,
        "kept",
        "log_ratio",
    ]
    expected = [
        (row.doc_id, *compute_metrics_brute_force(row.text)) for row in docs.collect()
    ]
    assert sort_rows(scored.select(*METRIC_COLUMNS).collect()) == sort_rows(expected)
