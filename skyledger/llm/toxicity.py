"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions an identity group, so a naive classifier learns to flag the identity term
itself. To counter this, each labelled sentence with an identity term is paired with copies that
substitute other terms, and any score difference within a pair is penalised.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import with_text_udf_columns
from skyledger.llm.training import (
    collect_features,
    sample_labelled_docs,
    minimise_with_adam,
    sigmoid,
)
from skyledger.llm.words import ALPHANUMERIC, TokenizedTexts, distinct, split_words
from skyledger.workspace import stage

# Neutral identity terms by category. A term is only swapped with others in the same tuple.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("female", "male", "transgender", "trans", "nonbinary", "cisgender"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    ("american", "canadian", "chinese", "indian", "japanese", "mexican"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic", "nondisabled"),
    ("elderly", "old", "young", "teenage"),
)

_STEM_BYTES = (4, 5, 6, 7)
_MAX_FEATURES = 8192
# The 99th percentile of chi-squared with one degree of freedom.
_G_TEST_THRESHOLD = 6.63
# In large samples, common words reach significance on tiny differences. They add no signal and would make rows dense.
_MIN_FREQUENCY_RATIO = 1.5
_NUM_IDENTITY_SWAPS = 3
_L1 = 0.1
_L2 = 0.3
_STEPS = 200
_LEARNING_RATE = 0.3
_NEW_FEATURES_PER_PASS = 256
_SLOPE_TOLERANCE, _LOSS_TOLERANCE = 1e-3, 1e-4
_SENTENCE_END = re.compile(r"[.!?\n]+")
_VECTOR_SCHEMA = "cues array<int>, values array<float>"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows, in coordinate (COO) format sorted by row."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def transposed_times(self, errors: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], num_columns)

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Return the submatrix of columns where ``column_mask`` is true."""
        entry_mask = column_mask[self.columns]
        return SparseRows(
            self.count,
            self.rows[entry_mask],
            np.cumsum(column_mask)[self.columns[entry_mask]] - 1,
            self.values[entry_mask],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression whose features (``cues``) are hashes of words and prefixes associated with toxic text."""

    cues: pd.Index
    weights: np.ndarray
    bias: float

    def score(self, passage_words: int, texts: pa.Array) -> list[np.ndarray]:
        passages, first_passage_indices = _tokenize(texts).in_parts(passage_words)
        logits = _compute_log_rates(self.cues, passages).times(self.weights) + self.bias
        return [sigmoid(np.maximum.reduceat(logits, first_passage_indices))]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    pairing_penalty: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a toxicity classifier on ``labels`` joined by ``doc_id`` (``label`` 1 is toxic, 0 is not).

    At most ``max_rows`` labelled documents are used. Each contributes its log loss plus
    ``pairing_penalty`` times the mean squared logit difference from swapping its ``identity_terms``.
    Weights are constrained to be non-negative, so benign words cannot offset toxic ones.

    Other labels and null ids are ignored, and duplicate rows count once. With no labels, every
    text scores 0.25.
    """
    sample = stage(
        sample_labelled_docs(docs, labels.where(F.col("label").isin(0, 1)), max_rows),
        "labelled",
    )
    cues, feature_scales = _select_features(sample)
    examples = with_text_udf_columns(
        sample, partial(_extract_feature_lists, cues), _VECTOR_SCHEMA
    )
    compute_deltas = partial(_compute_identity_swap_deltas, cues, identity_terms)
    examples = collect_features(
        with_text_udf_columns(
            examples, compute_deltas, f"changes array<struct<{_VECTOR_SCHEMA}>>"
        )
    )
    targets = examples["label"].to_numpy()
    deltas = examples["changes"].combine_chunks().flatten()
    # Scale features so that the L1 and L2 penalties are weakest on the most discriminative ones.
    feature_matrix = _build_scaled_matrix(
        examples["cues"].combine_chunks(),
        examples["values"].combine_chunks(),
        feature_scales,
    )
    swap_deltas = _build_scaled_matrix(
        deltas.field("cues"), deltas.field("values"), feature_scales
    )
    weights, bias = _fit_weights(
        feature_matrix, targets, swap_deltas, pairing_penalty, len(cues)
    )
    return ToxicityModel(
        cues[weights > 0], (weights * feature_scales)[weights > 0], bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, passage_words: int = 1000
) -> DataFrame:
    """Add or replace the ``score`` column with the probability that each document is toxic.

    Long texts are split evenly into passages of at least ``passage_words`` words and take the maximum
    passage score, so surrounding benign text cannot dilute a toxic passage.

    The score depends only on the row's full ``text``, so duplicate rows get the same score. Null or
    empty text has no features and gets the model's minimum score.
    """
    if passage_words < 1:
        raise ValueError("a passage needs at least one word")
    return with_text_udf_columns(
        docs, partial(model.score, passage_words), "score double"
    )


def _fit_weights(
    texts: SparseRows,
    targets: np.ndarray,
    swap_deltas: SparseRows,
    pairing_penalty: float,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the regularised loss, using an active-set method.

    The solution is sparse, so each pass optimises only the active features plus the inactive ones with
    the most negative gradients: up to the size of the active set or ``_NEW_FEATURES_PER_PASS``, whichever
    is larger. Iteration stops once the loss has converged and no inactive feature would reduce it.
    """
    weights = np.zeros(num_features)
    bias = np.log([(targets.sum() + 1) / (len(targets) - targets.sum() + 3)])

    def compute_gradients(
        features: SparseRows, deltas: SparseRows, coefs: np.ndarray
    ) -> list[np.ndarray]:
        errors = sigmoid(features.times(coefs) + bias) - targets
        pairing_gradient = (
            2
            * pairing_penalty
            / _NUM_IDENTITY_SWAPS
            * deltas.transposed_times(deltas.times(coefs), len(coefs))
        )
        return [
            features.transposed_times(errors, len(coefs))
            + pairing_gradient
            + _L1
            + _L2 * coefs,
            errors.sum(keepdims=True),
        ]

    def compute_loss() -> float:
        logits = texts.times(weights) + bias
        pairing_loss = (
            pairing_penalty
            / _NUM_IDENTITY_SWAPS
            * (swap_deltas.times(weights) ** 2).sum()
        )
        return (
            (np.logaddexp(0, logits) - targets * logits).sum()
            + pairing_loss
            + weights @ (_L1 + _L2 / 2 * weights)
        )

    activation_counts = np.zeros(num_features, int)
    best_loss = np.inf
    while True:
        # A feature that has been activated twice stays active, which prevents infinite cycling.
        is_active = (weights > 0) | (activation_counts > 1)
        loss = compute_loss()
        gradients = np.where(
            is_active, 0, compute_gradients(texts, swap_deltas, weights)[0]
        )
        candidates = np.argsort(gradients, kind="stable")[
            : max(_NEW_FEATURES_PER_PASS, is_active.sum())
        ]
        new_features = candidates[gradients[candidates] < -_SLOPE_TOLERANCE]
        is_improving = best_loss - loss > _LOSS_TOLERANCE * (1 + loss)
        if not len(new_features) and not is_improving:
            return weights, float(bias[0])
        is_active[new_features], best_loss = True, min(best_loss, loss)
        activation_counts[new_features] += 1
        active_weights = weights[is_active]
        gradient_fn = partial(
            compute_gradients,
            texts.only(is_active),
            swap_deltas.only(is_active),
            active_weights,
        )
        minimise_with_adam(
            [active_weights, bias],
            gradient_fn,
            _STEPS,
            _LEARNING_RATE,
            partial(np.maximum, active_weights, 0, out=active_weights),
        )
        weights[is_active] = active_weights


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, and the text index of each hash."""
    text_indices, (stemmed_word_indices, stem_hashes) = words.owners(), zip(
        *map(words.stems, _STEM_BYTES)
    )
    terms = np.concatenate([words.hashes, *stem_hashes]).view(np.int64)
    return terms, np.concatenate(
        [text_indices, text_indices[np.concatenate(stemmed_word_indices)]]
    )


def _split_by_row(
    num_rows: int, rows: np.ndarray, values: np.ndarray
) -> list[np.ndarray]:
    return np.split(values, np.searchsorted(rows, np.arange(num_rows)))[1:]


def _distinct_terms(texts: pa.Array) -> list[list[np.ndarray]]:
    terms, text_indices = _hash_terms(_tokenize(texts))
    order = np.argsort(text_indices, kind="stable")
    return [
        [
            distinct(text_terms)
            for text_terms in _split_by_row(
                len(texts), text_indices[order], terms[order]
            )
        ]
    ]


def _select_features(sample: DataFrame) -> tuple[pd.Index, np.ndarray]:
    """Return the terms most associated with toxic documents by G-test, and their squared log frequency ratios."""
    count_exprs = [
        F.count_if(F.col("label") == 1).alias("toxic"),
        F.count_if(F.col("label") == 0).alias("clean"),
    ]
    total_toxic, total_clean = sample.agg(*count_exprs).first()
    if not total_toxic or not total_clean:
        return pd.Index([], dtype=np.int64), np.zeros(0)

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / sum(counts))).otherwise(0.0)
            for count in counts
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(total_toxic), F.lit(total_clean))
    )
    smoothing = 1 / (total_toxic + total_clean)
    ratio = (toxic / total_toxic + smoothing) / (clean / total_clean + smoothing)
    terms = with_text_udf_columns(sample, _distinct_terms, "terms array<long>")
    selected_terms = (
        terms.select("label", F.explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
        .where(
            F.col("term").isNotNull()
            & (ratio > _MIN_FREQUENCY_RATIO)
            & (g_statistic > _G_TEST_THRESHOLD)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(_MAX_FEATURES)
        .select("term", (F.log(ratio) ** 2).alias("evidence"))
        .toArrow()
    )
    return (
        pd.Index(selected_terms["term"].to_numpy()),
        selected_terms["evidence"].to_numpy(),
    )


def _compute_log_rates(cues: pd.Index, words: TokenizedTexts) -> SparseRows:
    """Compute each feature's log rate per text. Lengths are offset by 100 words so sentence length has little effect."""
    (terms, text_indices), lengths = _hash_terms(words), np.diff(words.bounds)
    feature_indices = cues.get_indexer(terms)
    num_columns = max(len(cues), 1)
    flat_indices, counts = np.unique(
        (text_indices * num_columns + feature_indices)[feature_indices >= 0],
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, num_columns)
    return SparseRows(
        len(lengths), rows, columns, np.log1p(counts / (1 + lengths[rows] / 100))
    )


def _extract_feature_lists(cues: pd.Index, texts: pa.Array) -> list[list[np.ndarray]]:
    rates = _compute_log_rates(cues, _tokenize(texts))
    arrays = rates.columns.astype(np.int32), rates.values.astype(np.float32)
    return [_split_by_row(rates.count, rates.rows, array) for array in arrays]


def _compute_identity_swap_deltas(
    cues: pd.Index, identity_terms: Sequence[Sequence[str]], texts: pa.Array
) -> list[list[list[dict]]]:
    """Compute each text's feature deltas from swapping identity terms, using only the sentences that contain one."""
    replacements = {
        term.lower(): sorted(set(category) - {term})
        for category in identity_terms
        for term in category
        if len(category) > 1
    }
    identity_regex = re.compile(
        rf"\b(?:{'|'.join(map(re.escape, replacements))})\b", re.ASCII
    )
    texts, deltas = pc.utf8_lower(texts), [[] for _ in texts]
    for row in (
        np.flatnonzero(pc.match_substring_regex(texts, identity_regex.pattern))
        if replacements
        else ()
    ):
        passage = " ".join(
            filter(identity_regex.search, _SENTENCE_END.split(texts[row].as_py()))
        )
        random_choice = np.random.default_rng(len(passage)).choice
        counterfactuals = [
            identity_regex.sub(
                lambda match: random_choice(replacements[match[0]]), passage
            )
            for _ in range(_NUM_IDENTITY_SWAPS)
        ]
        (original_columns, *swapped_columns), (original_values, *swapped_values) = (
            _extract_feature_lists(cues, pa.array([passage, *counterfactuals]))
        )
        for columns, values in zip(swapped_columns, swapped_values):
            delta = np.bincount(columns, values, len(cues)) - np.bincount(
                original_columns, original_values, len(cues)
            )
            deltas[row].append(
                {
                    "cues": np.flatnonzero(delta).tolist(),
                    "values": delta[delta != 0].tolist(),
                }
            )
    return [deltas]


def _build_scaled_matrix(
    cues: pa.ListArray, values: pa.ListArray, feature_scales: np.ndarray
) -> SparseRows:
    columns = cues.flatten().to_numpy()
    rows = pc.list_parent_indices(cues).to_numpy()
    return SparseRows(
        len(cues), rows, columns, values.flatten().to_numpy() * feature_scales[columns]
    )
