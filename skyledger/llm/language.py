"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import apply_text_udf, with_text_udf_columns
from skyledger.llm.training import fit_temperature, sample_labelled_docs, softmax

UNDETERMINED = "und"

_BUCKET_BITS = 16
_DIMENSIONS = 16
_EPOCHS = 3
_LEAST_STEPS = 3000
_LEARNING_RATE = 0.2
_CALIBRATION_STRIDE = 5
_CHUNK_BYTES = 2**16
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_LETTER_TRANSLATION_TABLE = bytes(
    value if value > 127 or chr(value).isalpha() else ord(" ") for value in range(256)
)

# A text's subword hash buckets and their relative frequencies. Compact because training holds all bags in memory.
_BAG_DTYPE = np.dtype([("bucket", "<u2"), ("share", "<f2")])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, taking 256 KB per language.

    Averaging commutes with the linear layer, so ``logits`` holds each subword's embedding already
    multiplied by that layer and divided by the temperature.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    min_score: float

    def identify(
        self, texts: pa.Array
    ) -> tuple[Sequence[str], Sequence[float], Sequence[bool]]:
        predictions = [self._identify_one(text) for text in texts.to_pylist()]
        return tuple(zip(*predictions)) or ((), (), ())

    def _identify_one(self, text: str) -> tuple[str, float, bool]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, True
        logit_sum = np.zeros(len(self.languages))
        n_subwords = 0
        for buckets in _hash_subwords(text):
            logit_sum += np.ones(len(buckets), np.float32) @ self.logits.take(
                buckets, axis=0
            )
            n_subwords += len(buckets)
        probs = softmax(logit_sum / n_subwords)
        return (
            self.languages[probs.argmax()],
            float(probs.max()),
            bool(probs.max() < self.min_score),
        )


def fit_language_model(
    docs: DataFrame, max_rows: int = 6000, false_rejection_rate: float = 0.001
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text`` using stochastic gradient descent.

    Samples at most ``max_rows`` untruncated documents, balanced across languages. One fifth is held
    out to calibrate the probabilities and the rejection threshold. The threshold is the midpoint of
    the uniform probability and 1, lowered if it would reject more than a ``false_rejection_rate``
    fraction of the correctly classified texts.

    Rows with no id, language or letters are ignored, and duplicate rows count once. Without any
    training data, the model has no languages and rejects every text.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_labelled_docs(docs, labels, max_rows, balanced=True)
    examples = (
        with_text_udf_columns(sample, _build_subword_bags, "bag binary")
        .select("draw", "label", "bag")
        .collect()
    )
    rows = [
        (label, np.frombuffer(bag, _BAG_DTYPE))
        for _, label, bag in sorted(examples)
        if bag
    ]
    if not rows:
        return LanguageModel((), np.zeros((0, 0), np.float32), 1.0)
    row_labels, bags = zip(*rows)
    languages, class_ids = np.unique(row_labels, return_inverse=True)

    holdout_slice = slice(_CALIBRATION_STRIDE - 1, None, _CALIBRATION_STRIDE)
    holdout_indices = np.concatenate(
        [
            np.flatnonzero(class_ids == class_id)[holdout_slice]
            for class_id in range(len(languages))
        ]
    )
    logits = _fit_sgd(
        bags, class_ids, np.setdiff1d(np.arange(len(bags)), holdout_indices)
    )
    holdout_logits = [
        bags[i]["share"] @ logits[bags[i]["bucket"]] for i in holdout_indices
    ]
    holdout_logits = np.array(holdout_logits, float).reshape(-1, len(languages))
    temperature = fit_temperature(holdout_logits, class_ids[holdout_indices])
    correct_scores = softmax(holdout_logits / temperature).max(axis=1)[
        holdout_logits.argmax(axis=1) == class_ids[holdout_indices]
    ]
    score_quantile = (
        np.quantile(correct_scores, false_rejection_rate, method="lower")
        if len(correct_scores)
        else 1.0
    )
    min_score = float(min((1 + 1 / len(languages)) / 2, score_quantile))
    return LanguageModel(
        tuple(languages.tolist()), (logits / temperature).astype(np.float32), min_score
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag for low-confidence predictions.

    Each prediction depends only on the row's full ``text``, so duplicate rows get identical results.
    Ties go to the first language in lexicographic order. A text that is null or has no letters is
    labelled ``und``, scores 0 and is rejected. Existing columns with these three names are overwritten.
    """
    return with_text_udf_columns(docs, model.identify, _PREDICTION_SCHEMA)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that ``identify_language`` does not reject."""
    return docs.filter(~apply_text_udf(model.identify, _PREDICTION_SCHEMA)["rejected"])


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _hash_subwords(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all 2- to 4-byte n-grams in each space-padded word, one chunk of text at a time."""
    data = b" " + text.lower().encode().translate(_LETTER_TRANSLATION_TABLE) + b"   "
    for start in range(0, len(data) - 3, _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + 3]
        four_grams = np.ndarray(len(chunk) - 3, "<u4", chunk, strides=(1,)).copy()
        is_letter = np.frombuffer(chunk, np.uint8) != ord(" ")
        first = is_letter[:-3]
        second = is_letter[1:-2]
        third = is_letter[2:-1]
        ngrams = np.concatenate(
            [
                four_grams[first | second] & 0xFFFF,
                four_grams[second] & 0xFFFFFF,
                four_grams[second & third],
            ]
        )
        yield (ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)


def _build_subword_bags(texts: pa.Array) -> list[list[bytes]]:
    bags = []
    for text in texts.to_pylist():
        bucket_chunks = _hash_subwords(text if _has_letter(text) else "")
        counts = sum(
            np.bincount(chunk, minlength=2**_BUCKET_BITS) for chunk in bucket_chunks
        )
        buckets = np.flatnonzero(counts > 0)
        bags.append(
            np.rec.fromarrays(
                [buckets, counts[buckets] / max(counts.sum(), 1)], _BAG_DTYPE
            ).tobytes()
        )
    return [bags]


def _fit_sgd(
    bags: Sequence[np.ndarray], class_ids: np.ndarray, train_indices: np.ndarray
) -> np.ndarray:
    """Fit the embeddings and output layer with per-example SGD over ``train_indices``, and return their product.

    Embeddings are initialized to zero, so subwords unseen in training do not favour any language.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    output_weights = rng.normal(
        0, _DIMENSIONS**-0.5, (_DIMENSIONS, class_ids.max() + 1)
    ).astype(np.float32)
    epochs = max(_EPOCHS, -(-_LEAST_STEPS // len(train_indices)))
    shuffled_indices = np.concatenate(
        [rng.permutation(train_indices) for _ in range(epochs)]
    )
    for step, i in enumerate(shuffled_indices):
        lr = _LEARNING_RATE * (1 - step / len(shuffled_indices))
        buckets = bags[i]["bucket"].astype(int)
        freqs = bags[i]["share"].astype(np.float32)
        bag_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ bag_embeddings
        error = softmax(mean_embedding @ output_weights)
        error[class_ids[i]] -= 1
        # Divide by the squared norm so the step size of the mean embedding is independent of text length.
        embeddings[buckets] = bag_embeddings - np.outer(
            freqs * (lr / (freqs @ freqs)), output_weights @ error
        )
        output_weights -= (
            lr / (1 + mean_embedding @ mean_embedding) * np.outer(mean_embedding, error)
        )
    return embeddings @ output_weights
