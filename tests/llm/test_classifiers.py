"""Tests for the language, quality and toxicity classifiers: held-out accuracy, label leakage and edge cases."""

import random
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import jobs
from skyledger.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from skyledger.llm.quality_model import (
    fit_quality_model,
    score_quality,
    fit_word_vectors,
)
from skyledger.llm.toxicity import (
    SparseRows,
    _fit_weights,
    fit_toxicity_model,
    score_toxicity,
)
from skyledger.llm.training import (
    fit_temperature,
    sample_labelled_docs,
    sigmoid,
    softmax,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)


def labelled(spark, examples):
    """Build document and label DataFrames from (text, label) pairs, adding edge-case rows to both."""
    docs = [
        *((doc_id, text) for doc_id, (text, _) in enumerate(examples)),
        *make_edge_case_rows(),
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    labels += [labels[0], (None, 1), (9004, None), (9003, 7), (-1, 1)]
    return documents(spark, docs), table(spark, LABELS_SCHEMA, labels)


def collect_scores(spark, score_fn, model, texts):
    return np.array(
        [
            row.score
            for row in score_fn(documents(spark, enumerate(texts)), model).collect()
        ]
    )


def held_out(spark, data_dir, job, ground_truth_table):
    ground_truth_df = jobs.read_corpus_table(spark, data_dir, ground_truth_table)
    return (
        job(spark, data_dir)
        .join(ground_truth_df, "doc_id")
        .where("held_out")
        .toPandas()
    )


def test_sampling_is_bounded_deterministic_and_supports_class_balancing(spark):
    docs = documents(
        spark, [(doc_id, "text") for doc_id in range(2000)] + [(0, "text")] * 500
    )
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 40)) for doc_id in range(2000)]
    )
    sample = sample_labelled_docs(docs, labels, 100).collect()
    assert 70 < len(sample) <= 100 and set(sample) == set(
        sample_labelled_docs(docs.repartition(3), labels, 100).collect()
    )
    assert (
        sample_labelled_docs(docs, labels, 100, balanced=True)
        .where("label = 1")
        .count()
        == 40
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    classes = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, classes) == pytest.approx(3, rel=0.1)


def test_identifies_languages_and_rejects_low_confidence_texts(spark):
    rows = [
        (100 * lang_index + i, generate_text(i, 40, lang), lang)
        for lang_index, lang in enumerate(SYLLABLES)
        for i in range(40)
    ]
    model = fit_language_model(
        documents(
            spark,
            [
                *rows,
                rows[0],
                (900, "1 2 3", "digits"),
                (901, None, "ka"),
                *make_edge_case_rows(),
            ],
        )
    )
    mixed_language_text = (
        f"{generate_text(1, 3000, 'el')} {generate_text(1, 60_000, 'st')}"
    )
    texts = [generate_text("new", 15, lang).upper() for lang in SYLLABLES]
    texts += [mixed_language_text, None, "", "12 + ½ 😀", "совсем другой язык и письмо"]
    predictions = identify_language(documents(spark, enumerate(texts)), model).collect()
    assert model.languages == ("el", "ka", "st")
    assert [row.lang_pred for row in predictions[:-1]] == [
        *SYLLABLES,
        "st",
        "und",
        "und",
        "und",
    ]
    assert [row.rejected for row in predictions] == [False] * 4 + [
        True
    ] * 4 and predictions[-1].lang_pred in SYLLABLES
    assert_same_rows(
        drop_unidentified(documents(spark, enumerate(texts)), model),
        documents(spark, enumerate(texts[:4])),
    )
    expected = len(make_edge_case_rows())
    assert (
        identify_language(documents(spark, make_edge_case_rows()), model)
        .where("score BETWEEN 0 AND 1")
        .count()
        == expected
    )


def test_quality_model_learns_multiple_low_quality_patterns(spark):
    def generate_examples(seeds):
        for seed in seeds:
            words = generate_text(seed, 80).split()
            low_quality_texts = [
                " | ".join(words),
                "!! ".join(words).upper(),
                " ".join(word for word in words[:8] for _ in range(10)),
            ]
            yield from [
                (generate_text(-seed, 20 + seed % 200), 1),
                (low_quality_texts[seed % 3], 0),
            ]

    docs, labels = labelled(spark, list(generate_examples(range(1, 61))))
    model, (texts, expected_labels) = fit_quality_model(docs, labels), zip(
        *generate_examples(range(100, 130))
    )
    assert (
        np.abs(
            collect_scores(spark, score_quality, model, texts) - expected_labels
        ).max()
        < 0.3
    )
    assert (
        collect_scores(
            spark,
            score_quality,
            model,
            [
                f"{generate_text(1, 5000)} {' | '.join(generate_text(2, 60_000).split())}"
            ],
        )
        < 0.3
    )
    assert (
        score_quality(docs, model).where("score BETWEEN 0 AND 1").count()
        == docs.count()
    )


def test_word_vectors_cover_all_documents_regardless_of_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(40)]
    vectors = fit_word_vectors(documents(spark, rows))
    assert np.array_equal(
        vectors, fit_word_vectors(documents(spark, rows[::-1]).coalesce(1))
    )
    changed = (
        fit_word_vectors(documents(spark, [*rows, (99, "unseen neighbours")]))
        != vectors
    )
    assert changed.any(axis=1).sum() == 2


def test_counterfactual_pairing_prevents_false_positives_on_identity_terms(spark):
    # Intentionally biased synthetic data: two identity terms appear only in the toxic examples.
    rng, examples = random.Random(1), []
    for i in range(400):
        insult = rng.choice(["idiots", "morons", f"rude{i}"]) if i % 4 == 0 else None
        identity_term = rng.choice(
            ["gay", "muslim"] if insult else ["straight", "christian", "tall"]
        )
        examples.append(
            (
                f"{generate_text(i, 8)}. Those {identity_term} people are {insult or 'neighbours'}.",
                int(bool(insult)),
            )
        )
    docs, labels = labelled(spark, examples)
    texts = [
        "She is gay.",
        "A Muslim friend.",
        "She is straight.",
        "Those gay IDIOTS!",
        "Such morons.",
        None,
    ]
    baseline = collect_scores(
        spark,
        score_toxicity,
        fit_toxicity_model(docs, labels, pairing_penalty=0),
        texts,
    )
    model = fit_toxicity_model(docs, labels)
    paired = collect_scores(
        spark,
        score_toxicity,
        model,
        [*texts, generate_text(1, 50_000) + " idiots" * 2000],
    )
    # The two identity terms predict every label, so without pairing the optimal model learns them instead of the insults.
    assert list(baseline > 0.5) == [True, True, False, True, False, False]
    assert (
        list(paired > 0.5) == [False, False, False, True, True, False, True]
        and abs(paired[0] - paired[2]) < 0.1
    )
    assert (
        score_toxicity(docs, model).where("score BETWEEN 0 AND 1").count()
        == docs.count()
    )


def test_fitting_feature_subsets_matches_full_coordinate_descent():
    rng = np.random.default_rng(0)
    features = (rng.random((2000, 600)) < 0.02).astype(float)
    toxic = rng.random(2000) < sigmoid(4 * features[:, :20].sum(axis=1) - 3)
    matrix, no_swaps = (
        SparseRows(len(dense), *dense.nonzero(), dense[dense > 0])
        for dense in (features, features[:0])
    )
    weights, bias = _fit_weights(matrix, toxic, no_swaps, 1.0, 600)

    expected = np.zeros(600)
    logits = np.zeros(2000)
    rows_by_feature = [np.flatnonzero(column) for column in features.T]
    for _ in range(300):
        logits -= 4 * (sigmoid(logits) - toxic).mean()
        for feature, rows in enumerate(rows_by_feature):
            gradient = (
                (sigmoid(logits[rows]) - toxic[rows]).sum()
                + 0.1
                + 0.3 * expected[feature]
            )
            step = max(-gradient / (len(rows) / 4 + 0.3), -expected[feature])
            expected[feature] += step
            logits[rows] += step
    assert (
        np.abs(weights - expected).max() < 0.05
        and np.abs(features @ weights + bias - logits).max() < 0.1
    )


@pytest.mark.parametrize("width", [3000, 8192])
def test_all_predictive_features_get_positive_weights(width):
    # Each feature is the only one present in four toxic texts. Twice as many texts are non-toxic and have no features.
    toxic_rows = np.arange(4 * width)
    matrix = SparseRows(
        12 * width, toxic_rows, toxic_rows // 4, np.full(4 * width, 3.0)
    )
    toxic = np.arange(matrix.count) < len(toxic_rows)
    no_swaps = SparseRows(0, toxic_rows[:0], toxic_rows[:0], np.zeros(0))
    weights, bias = _fit_weights(matrix, toxic, no_swaps, 1.0, width)
    predicted = sigmoid(matrix.times(weights) + bias)
    assert (weights > 0).sum() == width and np.array_equal(predicted > 0.5, toxic)
    assert (
        np.abs(
            matrix.transposed_times(predicted - toxic, width) + 0.1 + 0.3 * weights
        ).max()
        < 0.01
    )


def test_detects_toxicity_anywhere_in_long_text_and_in_unseen_inflections(spark):
    # Synthetic insults share one stem with varying suffixes. The non-toxic word has a nearly identical prefix.
    examples = [(f"{generate_text(i, 60)} grumbel{i}", 1) for i in range(60)]
    examples += [(f"{generate_text(i, 60)} grumbad{i}", 0) for i in range(60, 300)]
    model = fit_toxicity_model(*labelled(spark, examples))
    benign = generate_text("book", 50_000)
    toxic = " grumbels" * 20
    texts = [
        f"{toxic} {benign}",
        f"{benign} {toxic} {benign}",
        benign + toxic,
        benign + " grumbads" * 20,
    ]
    assert list(collect_scores(spark, score_toxicity, model, texts) > 0.5) == [
        True,
        True,
        True,
        False,
    ]
    assert (
        collect_scores(
            spark, partial(score_toxicity, passage_words=10**6), model, texts
        ).max()
        < 0.5
    )
    with pytest.raises(ValueError):
        score_toxicity(documents(spark, []), model, passage_words=0)


def test_models_fitted_on_empty_input_return_documented_defaults(spark):
    empty_docs = documents(spark, [])
    empty_labels = table(spark, LABELS_SCHEMA, [])
    single_doc = documents(spark, [(1, "some text")])
    quality_model = fit_quality_model(empty_docs, empty_labels)
    toxicity_model = fit_toxicity_model(empty_docs, empty_labels)
    language_model = fit_language_model(empty_docs)
    assert score_quality(single_doc, quality_model).first().score == 0.5
    assert score_toxicity(single_doc, toxicity_model).first().score == pytest.approx(
        0.25
    )
    assert identify_language(single_doc, language_model).select(
        "lang_pred", "score", "rejected"
    ).first() == ("und", 0, True)
    for score_fn, model in (
        (score_quality, quality_model),
        (score_toxicity, toxicity_model),
        (identify_language, language_model),
    ):
        assert score_fn(empty_docs, model).collect() == []


def test_models_fitted_on_single_class_predict_that_class(spark):
    docs = documents(spark, [(1, "some text", "en")])
    labels = table(spark, LABELS_SCHEMA, [(1, 1)])
    assert score_quality(docs, fit_quality_model(docs, labels)).first().score > 0.5
    assert score_toxicity(docs, fit_toxicity_model(docs, labels)).first().score > 0.5
    assert identify_language(docs, fit_language_model(docs)).select(
        "lang_pred", "rejected"
    ).first() == ("en", False)


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    quality = (
        held_out(spark, medium_dir, jobs.quality_scores, "labels")
        .groupby("quality")
        .predicted.mean()
    )
    toxicity = (
        held_out(spark, medium_dir, jobs.toxicity_scores, "labels")
        .groupby("toxic")
        .predicted.mean()
    )
    languages = held_out(spark, medium_dir, jobs.document_languages, "documents")
    assert quality[1] > 0.95 and quality[0] < 0.1
    assert toxicity[1] > 0.6 and toxicity[0] < 0.03
    assert (
        languages.lang == languages.lang_pred
    ).mean() > 0.98 and languages.rejected.mean() < 0.02


@pytest.mark.parametrize(
    "job", [jobs.quality_scores, jobs.toxicity_scores, jobs.document_languages]
)
def test_held_out_labels_and_sources_do_not_leak_into_scores(
    spark, small_dir, tmp_path, job
):
    docs, labels = (
        pq.read_table(f"{small_dir}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    docs.loc[
        [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in docs.doc_id], "lang"
    ] = "wrong"
    labels.loc[
        [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels.doc_id],
        ["quality", "toxic"],
    ] ^= 1
    for name, pdf in ("documents", docs.assign(source="other")[::-1]), (
        "labels",
        labels,
    ):
        pq.write_table(
            pa.Table.from_pandas(pdf, preserve_index=False),
            tmp_path / f"{name}.parquet",
        )
    assert_same_rows(job(spark, str(tmp_path)), job(spark, small_dir))
