"""Shared training utilities for the supervised models.

Features are discretised into a fixed number of bins and training rows are counted per combination
of bins. Every row still contributes, but the size of the estimator's input stays bounded as the
history grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.workspace import stage

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def split(is_labelled: Column, time_col: str, train_until: datetime) -> Column:
    """Assign labelled rows before ``train_until`` to the training set and other labelled rows to the test set."""
    train_or_test = F.when(F.col(time_col) < F.lit(train_until), TRAIN).otherwise(TEST)
    return F.when(is_labelled, train_or_test).otherwise(UNLABELLED).alias("split")


def band(value: Column, low: int, high: int) -> Column:
    """Bin ``value`` by clamping it to ``[low, high]`` and rounding down. Nulls map to ``low - 1``."""
    bin_index = F.floor(F.least(F.greatest(value, F.lit(low)), F.lit(high)))
    return F.when(value.isNull(), low - 1).otherwise(bin_index).cast("int")


def fit_and_predict(
    df: DataFrame,
    estimator: Estimator,
    train_df: DataFrame,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Fit ``estimator`` on ``train_df`` and add a ``prediction`` column to ``df``.

    ``train_df`` must have ``label`` and ``weight`` columns. If it is empty, predictions are null.
    """
    train_df = stage(
        train_df.sortWithinPartitions(*feature_cols, "label"), "training-cells"
    )
    if train_df.isEmpty():
        return df.withColumn("prediction", F.lit(None).cast("double"))
    assemble = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform
    model = estimator.setWeightCol("weight").fit(assemble(train_df))
    # Each combination of bins is scored once, so the number of bins bounds the size of this lookup table.
    lookup = model.transform(assemble(df.select(*feature_cols).distinct())).select(
        *feature_cols, "prediction"
    )
    return df.join(F.broadcast(lookup), list(feature_cols))
