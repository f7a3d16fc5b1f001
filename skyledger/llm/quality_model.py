"""Document quality classifier: a two-layer network over random-indexing word vectors pooled per document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import sanitize_text, with_text_udf_columns
from skyledger.llm.training import (
    fit_temperature,
    collect_features,
    sample_labelled_docs,
    minimise_with_adam,
    sigmoid,
)
from skyledger.llm.words import (
    WORDS_AND_PUNCTUATION,
    TokenizedTexts,
    iter_chunks,
    split_words,
)

# Words are hashed into a fixed number of vectors, which take 8 MB regardless of corpus size.
_BUCKET_BITS, _DIMENSIONS = 15, 64
_NUM_FEATURES = _DIMENSIONS + 2
_CONTEXT_OFFSETS = (-2, -1, 1, 2)
_NONZEROS = 2
_BANDS = 256
_BAND_SCHEMA = "band int, sums binary"
_POOLING_BATCH_SIZE = 4096

_HIDDEN_UNITS = 32
_STEPS = 1200
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_FOLDS = 4


@dataclass(frozen=True)
class Network:
    """A feed-forward network with one ReLU hidden layer and a linear output."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def activations(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.activations(features) @ self.output + self.output_bias


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network
    temperature: float

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            sigmoid(
                self.network.logits(_pool_features(self.vectors, texts))
                / self.temperature
            ).round(9)
        ]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000
) -> QualityModel:
    """Train a binary classifier on ``labels``, joined by ``doc_id``: ``label`` 1 is high quality, 0 is low.

    Word vectors are fitted on all of ``docs``. The network is trained on at most ``max_rows`` labelled
    documents, and its temperature is calibrated on their out-of-fold logits. Other labels and null ids
    are ignored, and duplicate rows count once. If there are no labels, every text scores 0.5.
    """
    vectors = fit_word_vectors(docs)
    sample = sample_labelled_docs(
        docs, labels.filter(F.col("label").isin(0, 1)), max_rows
    )
    examples = collect_features(
        with_text_udf_columns(
            sample, partial(_extract_feature_lists, vectors), "features array<double>"
        )
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    targets = examples["label"].to_numpy().astype(int)

    fold_ids = np.arange(len(targets)) % _FOLDS
    oof_logits = np.zeros((len(targets), 2))
    for held_out in (fold_ids == fold for fold in range(_FOLDS)):
        oof_logits[held_out, 1] = _fit_network(
            features[~held_out], targets[~held_out]
        ).logits(features[held_out])
    return QualityModel(
        vectors, _fit_network(features, targets), fit_temperature(oof_logits, targets)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that a document is high quality.

    The score depends only on the row's full ``text``, so duplicate rows get the same score. A null or
    empty text is scored as an all-zero feature vector.
    """
    return with_text_udf_columns(docs, model.score, "score double")


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit one unit vector per word hash bucket by random indexing (Kanerva et al., 2000) over all texts.

    A word's hash defines a sparse index vector of +1 and -1 for each context offset. A word's vector is
    the sum of its neighbours' index vectors, so words with similar contexts get similar vectors. The
    sums are integers, so the result does not depend on partitioning.
    """
    partial_sums = docs.select(sanitize_text()).mapInArrow(_sum_contexts, _BAND_SCHEMA)
    sums = np.zeros((_BANDS, 2**_BUCKET_BITS * _DIMENSIONS // _BANDS))
    for band, data in (
        partial_sums.repartition("band").mapInArrow(_sum_bands, _BAND_SCHEMA).collect()
    ):
        sums[band] = np.frombuffer(data, np.int64)
    # Square-root scaling downweights frequent neighbours; a little noise gives unseen words distinct vectors.
    vectors = (np.sign(sums) * np.sqrt(np.abs(sums))).reshape(-1, _DIMENSIONS)
    vectors += np.random.default_rng(0).normal(0, 0.1, vectors.shape)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, WORDS_AND_PUNCTUATION, fold_case=False)


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(2**_BUCKET_BITS * _DIMENSIONS, np.int32)
    for words in (
        _tokenize(chunk) for batch in batches for chunk in iter_chunks(batch.column(0))
    ):
        row_starts = _hashes_to_buckets(words.hashes) * _DIMENSIONS
        text_ids = words.owners()
        hash_bytes = words.hashes.view(np.uint8).reshape(-1, 8).T
        for index, offset in enumerate(_CONTEXT_OFFSETS):
            left = slice(None, -abs(offset))
            right = slice(abs(offset), None)
            word, neighbour = (left, right) if offset > 0 else (right, left)
            is_same_text = text_ids[word] == text_ids[neighbour]
            for hash_byte in hash_bytes[
                index * _NONZEROS : (index + 1) * _NONZEROS, neighbour
            ]:
                signs = (1 - 2 * (hash_byte >> 7).astype(np.int32)) * is_same_text
                np.add.at(sums, row_starts[word] + hash_byte % _DIMENSIONS, signs)
    yield from _as_batches(
        {
            band: values
            for band, values in enumerate(np.split(sums, _BANDS))
            if values.any()
        }
    )


def _sum_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for band, data in zip(batch["band"].to_pylist(), batch["sums"]):
            totals[band] = totals.get(band, 0) + np.frombuffer(
                data.as_buffer(), np.int32
            ).astype(np.int64)
    yield from _as_batches(totals)


def _as_batches(bands: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if bands:
        sums = [values.tobytes() for values in bands.values()]
        yield pa.record_batch({"band": pa.array(list(bands), pa.int32()), "sums": sums})


def _pool_features(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Compute the mean word vector, its L2 norm and a repetition score for each text.

    A large norm indicates a narrow vocabulary. The repetition score uses each word's maximum cosine
    similarity to the next two words, raised to a high power so that only repeats contribute.
    """
    features = np.zeros((len(texts), _NUM_FEATURES))
    for row, hashes in zip(features, _tokenize(texts).by_text()):
        for start in range(0, len(hashes), _POOLING_BATCH_SIZE):
            batch = vectors.take(
                _hashes_to_buckets(hashes[start : start + _POOLING_BATCH_SIZE + 2]),
                axis=0,
            )
            row[:_DIMENSIONS] += np.einsum("ij->j", batch[:_POOLING_BATCH_SIZE])
            cosines = (
                np.einsum("ij,ij->i", batch[:-2], shifted)
                for shifted in (batch[1:-1], batch[2:])
            )
            row[-1] += (np.maximum(*cosines).clip(0.5, 1) ** 64).sum()
        # Smooth with a pseudocount of three zero vectors so very short texts do not get extreme values.
        row /= len(hashes) + 3
    features[:, -2] = np.linalg.norm(features[:, :_DIMENSIONS], axis=1)
    return features


def _extract_feature_lists(
    vectors: np.ndarray, texts: pa.Array
) -> list[list[np.ndarray]]:
    return [list(_pool_features(vectors, texts))]


def _fit_network(features: np.ndarray, targets: np.ndarray) -> Network:
    rng = np.random.default_rng(0)
    hidden = rng.normal(0, _NUM_FEATURES**-0.5, (_NUM_FEATURES, _HIDDEN_UNITS))
    hidden_bias = np.zeros(_HIDDEN_UNITS)
    output = np.zeros(_HIDDEN_UNITS)
    output_bias = np.zeros(1)
    network = Network(hidden, hidden_bias, output, output_bias)
    if not len(targets):
        return network
    # Scale the mean word vector as a group so its many dimensions do not dominate the other two features.
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    scale[:_DIMENSIONS] = np.linalg.norm(scale[:_DIMENSIONS]) / 3
    features = (features - mean) / scale

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(targets), size=_BATCH_ROWS)
        activations = network.activations(features[batch_indices])
        output_delta = (
            sigmoid(activations @ output + output_bias) - targets[batch_indices]
        ) / _BATCH_ROWS
        hidden_delta = np.outer(output_delta, output) * (activations > 0)
        return [
            features[batch_indices].T @ hidden_delta + _WEIGHT_DECAY * hidden,
            hidden_delta.sum(axis=0),
            output_delta @ activations + _WEIGHT_DECAY * output,
            output_delta.sum(keepdims=True),
        ]

    minimise_with_adam(
        [hidden, hidden_bias, output, output_bias],
        compute_gradients,
        _STEPS,
        _LEARNING_RATE,
    )
    return Network(
        hidden / scale[:, None],
        hidden_bias - (mean / scale) @ hidden,
        output,
        output_bias,
    )
