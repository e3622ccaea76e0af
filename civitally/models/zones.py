"""Service zones: weighted k-means over request locations.

MLlib's k-means initialization ignores weights and depends on partitioning, so it can miss a
high-volume address and is not reproducible. Here Spark selects candidates from all weighted points
as in k-means|| (Bahmani et al., 2012), using hash-based sampling. The initial centroids are
derived from those candidates, and Spark then refines them against the exact points.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    expr,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from civitally.functions.geo import (
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    METRES_PER_LATITUDE,
    METRES_PER_LONGITUDE,
    has_valid_coordinates,
    nearest_index,
    squared_metres_to,
)
from civitally.operators.centres import aggregate_weighted_points
from civitally.storage.scratch import create_small_dataframe

ZONES = 20

_DRAWS, _CANDIDATES_PER_ZONE = 5, 5
_NUM_RESTARTS = 8
_CONVERGENCE_TOLERANCE_METRES = 60.0
_METRES = np.array([METRES_PER_LATITUDE, METRES_PER_LONGITUDE])

_ZONE_SCHEMA = (
    "zone_id int, centre_latitude double, centre_longitude double, requests_count bigint, "
    "rms_metres double"
)

Site = tuple[float, float]


def fit_zones(requests: DataFrame, num_zones: int = ZONES) -> DataFrame:
    """Return one row per zone, numbered south to north, with its centroid, size and RMS distance.

    Returns fewer than ``num_zones`` rows only if there are fewer distinct locations.
    """
    points = aggregate_weighted_points(requests)
    summary = _summarize_candidates(points, num_zones)
    centroids, clusters = _init_centroids(summary, min(num_zones, len(summary))), []
    while centroids:
        clusters = _compute_cluster_stats(points, centroids)
        shifts = [
            np.subtract((z.latitude, z.longitude), centroids[z.site]) * _METRES
            for z in clusters
        ]
        if (
            len(clusters) == len(centroids)
            and max(math.hypot(*shift) for shift in shifts)
            <= _CONVERGENCE_TOLERANCE_METRES
        ):
            break
        # Reinitialize empty clusters at the point farthest from its nearest centroid.
        num_empty = len(centroids) - len(clusters)
        replacements = (
            [_find_farthest_point(points, centroids)] * num_empty if num_empty else []
        )
        centroids = sorted(
            [(zone.latitude, zone.longitude) for zone in clusters] + replacements
        )
    rows = [
        (zone.site + 1, *centroids[zone.site], zone.weight, zone.rms_metres)
        for zone in clusters
    ]
    return create_small_dataframe(requests.sparkSession, rows, _ZONE_SCHEMA)


def assign_zones(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``zone_id`` of the nearest centroid; null for requests without valid coordinates."""
    centroids = [
        (zone.centre_latitude, zone.centre_longitude)
        for zone in sorted(zones.collect())
    ]
    zone_id = (
        nearest_index(squared_metres_to(centroids)) + 1
        if centroids
        else lit(None).cast("int")
    )
    return requests.withColumn("zone_id", when(has_valid_coordinates(), zone_id))


def _weighted_centroid_aggs() -> list[Column]:
    """Return aggregate expressions for the weighted centroid and total weight.

    Whole microdegrees sum exactly in any order, so results are bit-for-bit reproducible.
    """

    def weighted_mean(axis: str, origin: float) -> Column:
        weighted_sum = f"sum(weight * rint(({axis} - {origin}D) * 1e6))"
        mean = f"{origin}D + {weighted_sum} / sum(weight) / 1e6"
        return expr(f"least(greatest({mean}, min({axis})), max({axis})) AS {axis}")

    return [
        weighted_mean("latitude", LATITUDE_RANGE[0]),
        weighted_mean("longitude", LONGITUDE_RANGE[0]),
        F.sum("weight").alias("weight"),
    ]


def _summarize_candidates(points: DataFrame, num_zones: int) -> np.ndarray:
    """Sample candidates and return the centroid and total weight of the points nearest to each.

    Each round samples points in proportion to their weight times their squared distance to the
    nearest existing candidate, so poorly covered points are likely to be sampled next.
    """
    candidates: list[Site] = []
    for round_index in range(_DRAWS):
        cost = col("weight") * (
            _nearest_site_struct(candidates).squared_metres if candidates else 1
        )
        uniform = (
            pmod(xxhash64("latitude", "longitude", lit(round_index)), 1 << 52) + 1
        ) / 2**52
        sampling_key = try_divide(-log(uniform), cost).alias("wait")
        keyed_points = points.select(sampling_key, "latitude", "longitude")
        ranked_points = keyed_points.orderBy(
            asc_nulls_last("wait"), "latitude", "longitude"
        )
        sample = ranked_points.take(_CANDIDATES_PER_ZONE * num_zones)
        candidates += [point[1:] for point in sample if point.wait is not None]
    cells = points.groupBy(_nearest_site_struct(candidates).site).agg(
        *_weighted_centroid_aggs()
    )
    return np.array(sorted(cell[1:] for cell in cells.collect())).reshape(-1, 3)


def _nearest_site_struct(sites: list[Site]) -> Column:
    """Return a struct of the nearest ``site`` index and its ``squared_metres``.

    Uses an Arrow UDF to support more sites than fit in a native Spark expression.
    """
    site_coords = np.array(sites).reshape(-1, 2)

    def find_nearest_site(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        north = (latitude.to_numpy()[:, None] - site_coords[:, 0]) * METRES_PER_LATITUDE
        east = (
            longitude.to_numpy()[:, None] - site_coords[:, 1]
        ) * METRES_PER_LONGITUDE
        sq_dists = north * north + east * east
        arrays = [sq_dists.argmin(axis=1), sq_dists.min(axis=1)]
        return pa.StructArray.from_arrays(arrays, ["site", "squared_metres"])

    return arrow_udf(find_nearest_site, "site bigint, squared_metres double")(
        "latitude", "longitude"
    )


def _init_centroids(summary: np.ndarray, k: int) -> list[Site]:
    if k == len(summary):
        return [(latitude, longitude) for latitude, longitude, _ in summary.tolist()]
    origin, weights = summary[0, :2], summary[:, 2]
    points = (summary[:, :2] - origin) * _METRES
    runs = [
        _k_means(points, weights, k, np.random.default_rng(seed))
        for seed in range(_NUM_RESTARTS)
    ]
    centroids, _ = min(runs, key=lambda run: run[1])
    return sorted(map(tuple, (origin + centroids / _METRES).tolist()))


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Return centroids and their cost, using greedy k-means++ seeding and Lloyd's algorithm."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (centroids[:, :1] - points[:, 0]) ** 2 + (
            centroids[:, 1:] - points[:, 1]
        ) ** 2

    centroids = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    min_sq_dists = squared_distances(centroids)[0]
    while len(centroids) < k:
        candidates = points[
            rng.choice(
                len(points), 8, p=weights * min_sq_dists / (weights @ min_sq_dists)
            )
        ]
        candidate_sq_dists = np.minimum(min_sq_dists, squared_distances(candidates))
        best = (candidate_sq_dists @ weights).argmin()
        centroids, min_sq_dists = (
            np.vstack([centroids, candidates[best]]),
            candidate_sq_dists[best],
        )

    cost = np.inf
    while (
        new_cost := weights @ (sq_dists := squared_distances(centroids)).min(axis=0)
    ) < cost:
        cost, labels = new_cost, sq_dists.argmin(axis=0)
        cluster_weights = np.bincount(labels, weights, k)
        for axis in (0, 1):
            weighted_sums = np.bincount(labels, weights * points[:, axis], k)
            np.divide(
                weighted_sums,
                cluster_weights,
                out=centroids[:, axis],
                where=cluster_weights > 0,
            )
    return centroids, cost


def _with_nearest_site(points: DataFrame, sites: list[Site]) -> DataFrame:
    distances = col("distances")
    return points.withColumn("distances", squared_metres_to(sites)).withColumns(
        {"site": nearest_index(distances), "squared_metres": array_min(distances)}
    )


def _compute_cluster_stats(points: DataFrame, centroids: list[Site]) -> list[Row]:
    """Return the weighted mean, total weight and RMS distance of each non-empty cluster."""
    rms_distance = expr(
        "sqrt(sum(weight * squared_metres) / sum(weight)) AS rms_metres"
    )
    return (
        _with_nearest_site(points, centroids)
        .groupBy("site")
        .agg(*_weighted_centroid_aggs(), rms_distance)
        .collect()
    )


def _find_farthest_point(points: DataFrame, centroids: list[Site]) -> Site:
    farthest = _with_nearest_site(points, centroids).selectExpr(
        "max((squared_metres, latitude, longitude))"
    )
    return farthest.first()[0][1:]
