"""Shared classifier training utilities: bounded sampling, optimisation and calibration."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import sanitize_text
from skyledger.operators.skew import lookup_join
from skyledger.workspace import stage

_TEMPERATURES = np.geomspace(1 / 20, 20, 241)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``text`` and ``label``, along with the sampling key ``draw``.

    ``labels`` has ``doc_id`` and ``label`` columns. Null and unmatched labels are ignored, and
    duplicate rows count once. If an id has several texts, the lexicographically smallest is used.
    ``draw`` is a hash of the id, so the sample does not depend on partitioning or retries.
    ``balanced`` gives every class the same quota instead of sampling proportionally.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels = valid_labels.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    )
    label_counts = stage(valid_labels.groupBy("label").count(), "label-counts")
    num_classes, total_rows = label_counts.agg(F.count("*"), F.sum("count")).first()
    population = F.col("count") * num_classes if balanced else F.lit(total_rows or 0)
    candidates = lookup_join(
        valid_labels, label_counts, ["label"], spread_by="doc_id"
    ).filter(F.col("draw") * population < max_rows)
    sampled_labels = (
        candidates.select("draw", "doc_id", "label")
        .orderBy("draw", "doc_id", "label")
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels.distinct()), "doc_id"
    )
    return sampled_docs.groupBy("draw", "label").agg(
        F.min(sanitize_text()).alias("text")
    )


def collect_features(examples: DataFrame) -> pa.Table:
    """Collect the features of a ``sample_labelled_docs`` sample, without ``text``, sorted by ``draw`` and ``label``."""
    return (
        examples.drop("text")
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
    apply_constraints: Callable[[], object] = lambda: None,
) -> None:
    """Update ``parameters`` in place using Adam (Kingma and Ba, 2015) with linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - step / (num_steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
        apply_constraints()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out ``logits`` (Guo et al., 2017), or 1 if empty.

    Label smoothing allows for one more error than was observed. Without it, a perfectly classified
    held-out set would drive the temperature to zero.
    """
    num_rows, num_classes = logits.shape
    if not num_rows:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_rows + 1 / num_classes) / (
        num_rows + 1
    )
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
