"""Grid-based borough classifier trained on the coordinates of requests with a known borough.

A point is assigned the majority borough of the finest enclosing grid cell with enough votes. If no
cell qualifies, it falls back to the borough with the nearest centroid.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lit,
)

from civitally.functions.geo import grid_cell, nearest_index, squared_metres_to
from civitally.functions.text import known_borough
from civitally.models.backtest import HOLDOUT_DAYS
from civitally.models.closure import TrainTestSplit
from civitally.operators.requests import filter_located
from civitally.operators.series import date_span
from civitally.storage.scratch import materialize

# Cells per degree, finest first. The city's bounding box has about 570,000 cells across all three.
_RESOLUTIONS = (512, 128, 32)
_MIN_VOTES = 3


class BoroughModel(NamedTuple):
    """The majority borough of each grid cell and the centroid of each borough."""

    cells: DataFrame
    centres: DataFrame


def borough_split(requests: DataFrame, days: int = HOLDOUT_DAYS) -> TrainTestSplit:
    """Add ``known_borough`` to requests with coordinates and split them into training and holdout.

    Labelled rows before the last ``days`` days are used for training; all others are held out.
    """
    start = date_sub(date_span(requests, "created_date").last, days - 1)
    located = filter_located(requests).withColumn(
        "known_borough", known_borough(col("borough"))
    )
    is_recent = coalesce(col("created_date") >= start, lit(False))
    is_training = col("known_borough").isNotNull() & ~is_recent
    return TrainTestSplit(located.filter(is_training), located.filter(~is_training))


def fit_boroughs(training: DataFrame) -> BoroughModel:
    """Aggregate votes once on the finest grid, then roll up to cell majorities and centroids."""
    max_resolution = _RESOLUTIONS[0]
    votes = materialize(
        training.groupBy(*grid_cell(max_resolution), "known_borough").agg(
            count("*").alias("votes"),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
        )
    )
    cells = (
        votes.withColumn("resolution", explode(lit(list(_RESOLUTIONS))))
        .withColumn("cell_y", expr(f"floor(cell_y * resolution / {max_resolution})"))
        .withColumn("cell_x", expr(f"floor(cell_x * resolution / {max_resolution})"))
        .groupBy("resolution", "cell_y", "cell_x", "known_borough")
        .agg(F.sum("votes").alias("votes"))
        .filter(col("votes") >= _MIN_VOTES)
        .groupBy("resolution", "cell_y", "cell_x")
        .agg(expr("min_by(known_borough, (-votes, known_borough)) AS winner"))
    )
    centroids = votes.groupBy("known_borough").agg(
        expr("sum(latitudes) / sum(votes) AS latitude"),
        expr("sum(longitudes) / sum(votes) AS longitude"),
    )
    return BoroughModel(cells, centroids)


def predict_boroughs(df: DataFrame, model: BoroughModel) -> DataFrame:
    """Add ``predicted_borough`` from the coordinates alone; null only if the model is empty."""
    df = df.withColumn("predicted_borough", lit(None).cast("string"))
    centroids = sorted(model.centres.collect())
    if not centroids:
        return df
    for resolution in _RESOLUTIONS:
        grid = broadcast(model.cells.filter(col("resolution") == resolution))
        df = (
            df.select("*", *grid_cell(resolution))
            .join(grid, ["cell_y", "cell_x"], "left")
            .withColumn("predicted_borough", coalesce("predicted_borough", "winner"))
            .drop(*grid.columns)
        )
    borough_names = lit([row.known_borough for row in centroids])
    distances = squared_metres_to([(row.latitude, row.longitude) for row in centroids])
    fallback = borough_names[nearest_index(distances)]
    return df.withColumn("predicted_borough", coalesce("predicted_borough", fallback))


def borough_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute classification accuracy over the rows with a known borough."""
    return predictions.selectExpr(
        "count(known_borough) AS scored_rows",
        "avg(int(predicted_borough = known_borough)) AS accuracy",
    )
