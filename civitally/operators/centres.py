"""Geometric medians: for each group, the point that minimizes the mean distance to its requests.

Spark aggregates a group's points into a log-polar grid centred on the current candidate, giving
the candidate's exact mean distance and a summary of bounded size. Replacing points with their
cell's centroid cannot increase the mean distance, so the summary's optimum is a lower bound on the
true optimum. A candidate within tolerance of that bound has converged; otherwise it is updated to
the summary's optimum. All groups usually converge in two passes over the points.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hypot

from civitally.functions.geo import (
    METRES_PER_LATITUDE,
    METRES_PER_LONGITUDE,
    offset_metres_from,
)
from civitally.operators.joins import broadcast_if_small, join_null_safe
from civitally.operators.requests import filter_located, with_clean_borough
from civitally.storage.scratch import materialize

# Initial grid resolution: rings per unit of ln(distance), and sectors per full circle.
_RINGS = 8
_SECTORS = 256

# Relative and absolute tolerances on the gap between a candidate's mean distance and the lower bound.
_TOLERANCE = 7e-4
_EPSILON_METRES = 1e-7
_SOLVER_TOLERANCE = 1e-4


def aggregate_weighted_points(
    requests: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Materialize the distinct locations per key, with their request count as ``weight``."""
    location_counts = (
        filter_located(requests).groupBy(*keys, "latitude", "longitude").count()
    )
    return materialize(location_counts.withColumnRenamed("count", "weight"))


def demand_centres(
    requests: DataFrame, keys: Sequence[str] = ("agency", "borough")
) -> DataFrame:
    """Approximate each group's geometric median to within 0.1% of the minimum mean distance."""
    points = aggregate_weighted_points(with_clean_borough(requests), keys)

    def weighted_mean_sql(axis: str) -> str:
        mean = f"sum(weight * {axis}) / sum(weight)"
        return f"least(greatest({mean}, min({axis})), max({axis})) AS centre_{axis}"

    candidates = points.groupBy(*keys).agg(
        expr(weighted_mean_sql("latitude")), expr(weighted_mean_sql("longitude"))
    )
    has_converged = expr(
        f"mean_metres <= least_metres * {1 + _TOLERANCE} + {_EPSILON_METRES}"
    )
    converged_dfs = []
    for iteration in itertools.count():
        # Refine the grid for slowly converging groups so their bound approaches the true optimum.
        evaluated = materialize(
            _evaluate_candidates(points, candidates, keys, fineness=1 + iteration // 3)
        )
        converged_dfs.append(evaluated.filter(has_converged))
        candidates = evaluated.filter(~has_converged).selectExpr(
            *keys,
            f"centre_latitude + best_north / {METRES_PER_LATITUDE} AS centre_latitude",
            f"centre_longitude + best_east / {METRES_PER_LONGITUDE} AS centre_longitude",
        )
        if candidates.isEmpty():
            break
    return functools.reduce(DataFrame.unionByName, converged_dfs).select(
        *keys, "requests_count", "centre_latitude", "centre_longitude", "mean_metres"
    )


def _evaluate_candidates(
    points: DataFrame, candidates: DataFrame, keys: Sequence[str], fineness: int
) -> DataFrame:
    """Compute each candidate's exact mean distance, lower bound and offset to the next candidate."""
    north, east = offset_metres_from(col("centre_latitude"), col("centre_longitude"))
    group_cols = candidates.columns
    cells = (
        join_null_safe(points, broadcast_if_small(candidates), keys)
        .withColumns({"north": north, "east": east, "metres": hypot(north, east)})
        .groupBy(
            *group_cols,
            expr(f"floor(ln(metres) * {_RINGS * fineness}) AS ring"),
            expr(
                f"floor(atan2(north, east) * {_SECTORS * fineness / math.tau}) AS sector"
            ),
        )
        .agg(
            F.sum("weight").alias("weight"),
            *[
                expr(f"sum(weight * {name}) / sum(weight) AS {name}")
                for name in ("north", "east", "metres")
            ],
        )
    )

    def solve_group(summary: pa.Table) -> pa.Table:
        weights = summary["weight"].to_numpy()
        normalized_weights = weights / weights.sum()
        mean_metres = normalized_weights @ summary["metres"].to_numpy()
        cell_centroids = np.column_stack(
            [summary["north"].to_numpy(), summary["east"].to_numpy()]
        )
        median, lower_bound = _geometric_median(cell_centroids, normalized_weights)
        values = [weights.sum(), mean_metres, lower_bound, *median]
        names = [
            "requests_count",
            "mean_metres",
            "least_metres",
            "best_north",
            "best_east",
        ]
        columns = summary.select(group_cols).slice(0, 1).columns + [
            [value] for value in values
        ]
        return pa.table(columns, names=group_cols + names)

    schema = (
        f"{candidates.schema.toNullable().toDDL()}, requests_count bigint, mean_metres double, "
        "least_metres double, best_north double, best_east double"
    )
    num_partitions = points.sparkSession.sparkContext.defaultParallelism
    return (
        cells.repartition(num_partitions, *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(solve_group, schema)
    )


def _geometric_median(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weighted geometric median and a lower bound on the minimum mean distance.

    Uses the ellipsoid method, which unlike Weiszfeld's algorithm does not slow down when the
    optimum coincides with an input point or the points are collinear. ``weights`` must sum to 1.
    """
    current = best = np.zeros(2)
    best_mean = weights @ np.hypot(*points.T)
    lower_bound = 0.0
    # By the triangle inequality the optimum is within twice the mean distance of any point.
    ellipsoid = np.eye(2) * (2 * best_mean) ** 2
    while best_mean > lower_bound * (1 + _SOLVER_TOLERANCE):
        offsets = current - points
        distances = np.hypot(*offsets.T)
        mean = weights @ distances
        if mean < best_mean:
            best, best_mean = current, mean
        subgradient = (weights / np.where(distances > 0, distances, np.inf)) @ offsets
        max_improvement = math.sqrt(max(subgradient @ ellipsoid @ subgradient, 0.0))
        lower_bound = max(lower_bound, mean - max_improvement)
        if max_improvement > 0:
            step = ellipsoid @ subgradient / max_improvement
            current = current - step / 3
            ellipsoid = 4 / 3 * (ellipsoid - 2 / 3 * np.outer(step, step))
    nearest = points[np.hypot(*(best - points).T).argmin()]
    return (
        nearest if weights @ np.hypot(*(nearest - points).T) <= best_mean else best
    ), float(lower_bound)
