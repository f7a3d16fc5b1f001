"""Predict an aircraft's destination airport.

A naive Bayes model scores every listed airport on three features, each learned as a histogram over
all training reports: the heading error relative to the destination, the distance to it at each
altitude, and the approach direction for that particular airport. The first two generalise to
airports that never appear as a destination in the training data.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    Point,
    bearing_deg,
    distance_km,
    turn_deg,
)
from skyledger.functions.reports import has_fix, all_not_null
from skyledger.models.training import TRAIN, band, split
from skyledger.operators.routes import DESTINATION, with_airport_coordinates
from skyledger.session import pickle_by_value
from skyledger.workspace import stage

# Heading error ("aim", degrees) and distance ("range", km) are binned on a square-root scale, so
# that the bins are narrowest where most of the data is.
_AIM_BANDS, _AIM_SCALE = 27, 2.0
_RANGE_BANDS, _RANGE_SCALE = 48, 1 / 3
_ALTITUDE_BANDS, _ALTITUDE_BAND_FT = 12, 4000
_SECTORS = 120

# Each model block takes about 20 MB. Every additional block requires another pass over the reports.
_AIRPORTS_PER_BLOCK = 20_000
_SCORES_PER_BATCH = 2**17


class _Model(NamedTuple):
    codes: list[str]
    positions: np.ndarray
    log_aim: np.ndarray
    log_range: np.ndarray
    log_approach: np.ndarray


def predict_destinations(
    history: DataFrame, airports: DataFrame, train_until: datetime
) -> DataFrame:
    """Predict each report's most likely destination using only its position, heading and altitude."""
    reports = with_airport_coordinates(
        history.where(has_fix() & F.col("heading_deg").between(0, 360)),
        airports,
        "destination",
    )
    features_df = reports.select(
        "id",
        split(all_not_null(*DESTINATION), "event_time", train_until),
        *(
            degrees.alias(name)
            for degrees, name in zip(Point.of(), ("latitude", "longitude"))
        ),
        "heading_deg",
        band(
            F.col("altitude_ft") / _ALTITUDE_BAND_FT + 1, 1, _ALTITUDE_BANDS - 1
        ).alias("altitude"),
        "destination",
        *DESTINATION,
    )
    model_blocks = _fit(features_df.where(F.col("split") == TRAIN), airports)
    initial_columns = {
        "predicted_destination": F.lit(None).cast("string"),
        "score": F.lit(-np.inf),
    }
    predictions = features_df.drop("destination", *DESTINATION).withColumns(
        initial_columns
    )
    for block_index, model in enumerate(model_blocks):
        predictions = stage(predictions, "destinations") if block_index else predictions
        predictions = predictions.mapInArrow(
            partial(pickle_by_value(_update_best_predictions), model=model),
            predictions.schema,
        )
    return predictions.select("id", "split", "predicted_destination")


def _fit(train_df: DataFrame, airports: DataFrame) -> Iterator[_Model]:
    """Compute the three histograms in one aggregation and yield one model per block of airports."""
    position = Point.of()
    destination = Point.of(*DESTINATION)
    heading_error = F.abs(
        turn_deg(F.col("heading_deg"), bearing_deg(position, destination))
    )
    bins = {
        "aim": band(F.sqrt(heading_error) * _AIM_SCALE, 0, _AIM_BANDS - 1),
        "range": band(
            F.sqrt(distance_km(position, destination)) * _RANGE_SCALE,
            0,
            _RANGE_BANDS - 1,
        ),
        "sector": band(
            (bearing_deg(destination, position) / 360 + 0.5) * _SECTORS, 0, _SECTORS - 1
        ),
    }
    grouping_sets = [["aim"], ["altitude", "range"], ["destination", "sector"]]
    columns = [name for grouping_set in grouping_sets for name in grouping_set]
    counts = stage(
        train_df.withColumns(bins).groupingSets(grouping_sets, *columns).count(),
        "histograms",
    )
    global_counts = counts.where(F.col("destination").isNull()).toArrow().to_pandas()
    if global_counts.empty:
        return

    def build_histogram(names: list[str], *shape: int) -> np.ndarray:
        histogram = np.zeros(shape)
        bin_counts = global_counts.dropna(subset=names)
        histogram[tuple(bin_counts[name].astype(int) for name in names)] = bin_counts[
            "count"
        ]
        return histogram

    aim_counts = build_histogram(grouping_sets[0], _AIM_BANDS)
    range_counts = build_histogram(grouping_sets[1], _ALTITUDE_BANDS, _RANGE_BANDS)
    mean_approaches = aim_counts.sum() / (airports.count() * _SECTORS)
    by_airport = counts.where(all_not_null("destination")).groupBy(
        F.col("destination").alias("code")
    )
    airport_counts = airports.join(
        by_airport.agg(F.collect_list(F.struct("sector", "count")).alias("seen")),
        "code",
        "left",
    )
    for block in batched(
        airport_counts.orderBy("code").toLocalIterator(), _AIRPORTS_PER_BLOCK
    ):
        approach_counts = np.zeros((len(block), _SECTORS))
        for sector_counts, airport in zip(approach_counts, block):
            for sector, count in airport.seen or ():
                sector_counts[sector] = count
        # Smooth the counts so that unseen directions and airports have a non-zero probability.
        approach_counts += (
            0.2 * approach_counts.mean(axis=1, keepdims=True) + 0.05 * mean_approaches
        )
        # Normalise by bin width (aim) or ring area (range) to make counts comparable across bins.
        yield _Model(
            codes=[airport.code for airport in block],
            positions=np.array(
                [(airport.latitude, airport.longitude) for airport in block]
            ),
            log_aim=np.log((aim_counts + 1) / np.diff(np.arange(_AIM_BANDS + 1) ** 2)),
            log_range=np.log(
                (range_counts + 1) / np.diff(np.arange(_RANGE_BANDS + 1) ** 4)
            ),
            log_approach=np.log(approach_counts),
        )


def _update_best_predictions(
    batches: Iterator[pa.RecordBatch], model: _Model
) -> Iterator[pa.RecordBatch]:
    """Replace each report's prediction if an airport in this block scores higher."""
    codes = pa.array(model.codes)
    batch_size = max(1, _SCORES_PER_BATCH // len(model.codes))
    airport_up, airport_east, airport_north = (
        axis.T for axis in _local_axes(*model.positions.T)
    )
    for input_batch in batches:
        for start in range(0, input_batch.num_rows, batch_size):
            batch = input_batch.slice(start, batch_size)
            up, east, north = _local_axes(
                batch["latitude"].to_numpy(), batch["longitude"].to_numpy()
            )
            heading = np.radians(batch["heading_deg"].to_numpy())[:, None]
            forward = north * np.cos(heading) + east * np.sin(heading)
            right = east * np.cos(heading) - north * np.sin(heading)
            aim_bin = (
                np.sqrt(
                    np.degrees(
                        np.abs(np.arctan2(right @ airport_up, forward @ airport_up))
                    )
                )
                * _AIM_SCALE
            )
            range_bin = (
                np.sqrt(np.arccos(np.clip(up @ airport_up, -1, 1)) * EARTH_RADIUS_KM)
                * _RANGE_SCALE
            )
            sector = (
                np.arctan2(up @ airport_east, up @ airport_north) / (2 * np.pi) + 0.5
            ) * _SECTORS
            scores = model.log_aim[aim_bin.astype(int)]
            scores += model.log_range[
                batch["altitude"].to_numpy()[:, None], range_bin.astype(int)
            ]
            scores += model.log_approach[
                np.arange(len(codes)), np.minimum(sector.astype(int), _SECTORS - 1)
            ]
            block_score = scores.max(axis=1)
            previous_score = batch["score"].to_numpy()
            block_prediction = codes.take(scores.argmax(axis=1))
            prediction = pc.if_else(
                pa.array(block_score > previous_score),
                block_prediction,
                batch["predicted_destination"],
            )
            yield pa.record_batch(
                [
                    *batch.columns[:-2],
                    prediction,
                    np.maximum(block_score, previous_score),
                ],
                batch.schema.names,
            )


def _local_axes(
    latitude: np.ndarray, longitude: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the up, east and north unit vectors at each position."""
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    up = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    east = np.column_stack([-np.sin(lon), np.cos(lon), np.zeros_like(lon)])
    return up, east, np.cross(up, east)
