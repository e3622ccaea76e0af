"""Find duplicate reports: requests of the same complaint type that are close in space and time.

Enumerating all matching pairs would take quadratic time at a hotspot. Instead, reports are assigned
to grid cells small enough that any two reports in a cell are within the radius. Each report then
needs only one edge per neighbouring cell, to the earliest match in that cell. This is enough to
find its earliest match overall and to preserve the connected components.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from civitally.functions.geo import METRES_PER_LATITUDE, METRES_PER_LONGITUDE
from civitally.functions.times import epoch_seconds, from_epoch_seconds
from civitally.operators.components import connected_components
from civitally.operators.joins import broadcast_if_small
from civitally.operators.requests import filter_located, where_parsed
from civitally.storage.scratch import materialize

# Cell size as a fraction of the radius: the diagonal fits within it, and two cells cover it.
_CELL_SIZE_RATIO = 0.7
_SEARCH_RADIUS_CELLS = 2

# Tasks process tiles, sized in cells per spatial axis and in multiples of the time window.
_TILE_CELLS = 32
_TILE_WINDOWS = 6
_TILE_KEYS = ["complaint_type", "tile_y", "tile_x", "tile_time"]

_COMPARISON_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class ProximityConfig:
    """Distance and time thresholds. ``tile_rows`` limits task memory without affecting results."""

    metres: float = 100.0
    seconds: int = 3600
    tile_rows: int = 250_000


def nearby_duplicate_reports(
    requests: DataFrame, close: ProximityConfig = ProximityConfig()
) -> DataFrame:
    """Return the earliest match for each request that duplicates an earlier nearby request."""
    return (
        _link_earlier_neighbours(_reports(requests), close)
        .groupBy("unique_key")
        .agg(F.min(struct("earlier_second", "earlier_key")).alias("original"))
        .select(
            "unique_key",
            col("original.earlier_key").alias("original_key"),
            from_epoch_seconds(col("original.earlier_second")).alias(
                "original_created_at"
            ),
        )
    )


def incident_clusters(
    requests: DataFrame, close: ProximityConfig = ProximityConfig()
) -> DataFrame:
    """Assign each request to an incident, defined as a connected component of nearby reports."""
    reports = _reports(requests)
    edges = _link_earlier_neighbours(reports, close).select("unique_key", "earlier_key")
    components = connected_components(edges).toDF("unique_key", "incident_key")
    sizes = components.groupBy("incident_key").agg(count("*").alias("incident_size"))
    singletons = (
        reports.select("unique_key")
        .distinct()
        .join(components, "unique_key", "left_anti")
    )
    return singletons.selectExpr(
        "unique_key", "unique_key AS incident_key", "1L AS incident_size"
    ).unionByName(components.join(broadcast_if_small(sizes), "incident_key"))


def _reports(requests: DataFrame) -> DataFrame:
    """Materialize the distinct reports with a key, type, creation time and valid coordinates."""
    located = filter_located(requests).where("complaint_type IS NOT NULL")
    valid = where_parsed(located, "unique_key IS NOT NULL AND created_at IS NOT NULL")
    second = epoch_seconds(col("created_at")).alias("second")
    return materialize(
        valid.select(
            "unique_key", "complaint_type", "latitude", "longitude", second
        ).distinct()
    )


def _link_earlier_neighbours(reports: DataFrame, close: ProximityConfig) -> DataFrame:
    """Build edges from each report to its earliest preceding match in each neighbouring cell."""
    report_count = reports.count()
    tiled = _assign_tiles(reports, close)
    tile_keys = _TILE_KEYS
    if report_count > close.tile_rows:
        tiled = _split_skewed_tiles(tiled, close.tile_rows)
        tile_keys = [*_TILE_KEYS, "probe_part", "target_part"]
    # Hash many small tiles into each bundle: a Python call per tile would cost more than the search.
    parallelism = reports.sparkSession.sparkContext.defaultParallelism
    num_bundles = max(2 * parallelism, math.ceil(4 * report_count / close.tile_rows))

    def find_matches(bundle: pd.DataFrame) -> pd.DataFrame:
        return _find_first_matches(bundle, close)

    return (
        tiled.withColumn("bundle", pmod(xxhash64(*tile_keys), num_bundles))
        .select("bundle", "is_probe", "cell_y", "cell_x", *reports.columns)
        .repartition(max(parallelism, num_bundles // 16), "bundle")
        .groupBy("bundle")
        .applyInPandas(
            find_matches, "unique_key bigint, earlier_key bigint, earlier_second bigint"
        )
    )


def _assign_tiles(reports: DataFrame, close: ProximityConfig) -> DataFrame:
    """Emit each report as a probe in its own tile and as a target in every tile within range.

    Among reports with the same coordinates and second, only the two smallest keys can be an
    earliest match. A hotspot thus yields at most two targets per second, whatever its probe count.
    """
    cell_size = _CELL_SIZE_RATIO * close.metres
    tile_seconds = _TILE_WINDOWS * close.seconds + 1
    gridded = reports.withColumns(
        {
            "cell_y": floor(col("latitude") * (METRES_PER_LATITUDE / cell_size)),
            "cell_x": floor(col("longitude") * (METRES_PER_LONGITUDE / cell_size)),
        }
    )
    axes = {
        "tile_y": ("cell_y", _TILE_CELLS, _SEARCH_RADIUS_CELLS, _SEARCH_RADIUS_CELLS),
        "tile_x": ("cell_x", _TILE_CELLS, _SEARCH_RADIUS_CELLS, _SEARCH_RADIUS_CELLS),
        "tile_time": ("second", tile_seconds, 0, close.seconds),
    }
    point_window = Window.partitionBy(
        "complaint_type", "latitude", "longitude", "second"
    )
    probes = gridded.withColumn("is_probe", lit(True))
    targets = (
        gridded.withColumn(
            "place", row_number().over(point_window.orderBy("unique_key"))
        )
        .where("place <= 2")
        .drop("place")
        .withColumn("is_probe", lit(False))
    )
    for name, (axis, tile_size, pad_before, pad_after) in axes.items():
        first_tile = f"floor(({axis} - {pad_before}) / {tile_size})"
        last_tile = f"floor(({axis} + {pad_after}) / {tile_size})"
        probes = probes.withColumn(name, expr(f"floor({axis} / {tile_size})"))
        targets = targets.withColumn(
            name, expr(f"explode(sequence({first_tile}, {last_tile}))")
        )
    return probes.unionByName(targets)


def _split_skewed_tiles(tiled: DataFrame, max_rows: int) -> DataFrame:
    """Salt the probes and targets of skewed tiles, replicating rows to cover every salt pair."""
    skewed_tiles = (
        tiled.groupBy(*_TILE_KEYS)
        .agg(
            expr(f"count_if(is_probe) div {max_rows} + 1 AS probe_parts"),
            expr(f"count_if(NOT is_probe) div {max_rows} + 1 AS target_parts"),
        )
        .where("probe_parts > 1 OR target_parts > 1")
    )
    salted = tiled.join(broadcast_if_small(skewed_tiles), _TILE_KEYS, "left")
    for role, has_role in (("probe", "is_probe"), ("target", "NOT is_probe")):
        num_salts = f"coalesce({role}_parts, 1)"
        row_salt = f"array(pmod(xxhash64(unique_key, second), {num_salts}))"
        all_salts = f"sequence(0, {num_salts} - 1)"
        salted = salted.withColumn(
            f"{role}_part", expr(f"explode(if({has_role}, {row_salt}, {all_salts}))")
        )
    return salted


def _is_within_radius(
    lat_deltas: np.ndarray, lon_deltas: np.ndarray, close: ProximityConfig
) -> np.ndarray:
    dy = lat_deltas * METRES_PER_LATITUDE
    dx = lon_deltas * METRES_PER_LONGITUDE
    return dy * dy + dx * dx <= close.metres * close.metres


def _candidate_ranges(
    probes: np.recarray, targets: np.recarray, grid_width: int, close: ProximityConfig
) -> np.ndarray:
    """Return probe, start and end indices for each nearby cell's targets in the probe's time window."""
    cells, cell_starts, cell_indices = np.unique(
        targets.cell, return_index=True, return_inverse=True
    )
    time_origin = min(probes.second.min(), targets.second.min()) - close.seconds
    time_span = max(probes.second.max(), targets.second.max()) - time_origin + 1
    sort_keys = cell_indices * time_span + (targets.second - time_origin)
    bounding_boxes = {
        axis: [
            reducer.reduceat(targets[axis], cell_starts)
            for reducer in (np.minimum, np.maximum)
        ]
        for axis in ("latitude", "longitude")
    }
    ranges = []
    for dy, dx in itertools.product(
        range(-_SEARCH_RADIUS_CELLS, _SEARCH_RADIUS_CELLS + 1), repeat=2
    ):
        neighbour_cells = probes.cell + dy * grid_width + dx
        cell_idx = np.searchsorted(cells, neighbour_cells).clip(max=len(cells) - 1)
        deltas = [
            probes[axis] - probes[axis].clip(low[cell_idx], high[cell_idx])
            for axis, (low, high) in bounding_boxes.items()
        ]
        probe_idx = np.flatnonzero(
            (cells[cell_idx] == neighbour_cells) & _is_within_radius(*deltas, close)
        )
        search_keys = cell_idx[probe_idx] * time_span + (
            probes.second[probe_idx] - time_origin
        )
        start = np.searchsorted(sort_keys, search_keys - close.seconds)
        ranges.append(
            np.stack(
                [
                    probe_idx,
                    start,
                    np.searchsorted(sort_keys, search_keys, side="right"),
                ]
            )
        )
    return np.concatenate(ranges, axis=1)


def _find_first_matches(bundle: pd.DataFrame, close: ProximityConfig) -> pd.DataFrame:
    """Scan each candidate range in time order for the first earlier report within the radius."""
    y, x = (
        bundle[axis] - bundle[axis].min() + _SEARCH_RADIUS_CELLS
        for axis in ("cell_y", "cell_x")
    )
    grid_height = y.max() + _SEARCH_RADIUS_CELLS + 1
    grid_width = x.max() + _SEARCH_RADIUS_CELLS + 1
    bundle = bundle.assign(
        cell=(bundle.complaint_type.factorize()[0] * grid_height + y) * grid_width + x
    )
    ordered = bundle.sort_values(["cell", "second", "unique_key"])
    points = ordered[["cell", "second", "unique_key", "latitude", "longitude"]]
    probes = points[ordered.is_probe].to_records(index=False)
    targets = points[~ordered.is_probe].drop_duplicates().to_records(index=False)

    matches = [np.empty((2, 0), np.int64)]
    if len(probes) and len(targets):
        probe_idx, start, end = _candidate_ranges(probes, targets, grid_width, close)
        stride = 1
        while (pending := start < end).any():
            probe_idx = probe_idx[pending]
            start = start[pending]
            end = end[pending]
            candidate_idx = np.minimum(
                start[:, None] + np.arange(stride), end[:, None] - 1
            )
            probe = probes[probe_idx][:, None]
            candidate = targets[candidate_idx]
            is_match = (
                (candidate.unique_key != probe.unique_key)
                & (
                    (candidate.second < probe.second)
                    | (candidate.unique_key < probe.unique_key)
                )
                & _is_within_radius(
                    probe.latitude - candidate.latitude,
                    probe.longitude - candidate.longitude,
                    close,
                )
            )
            has_match = is_match.any(axis=1)
            matches.append(
                np.stack([probe_idx, start + is_match.argmax(axis=1)])[:, has_match]
            )
            start = np.where(has_match, end, start + stride)
            stride = max(1, min(2 * stride, _COMPARISON_BATCH_SIZE // len(probe_idx)))
    probe_idx, target_idx = np.concatenate(matches, axis=1)
    return pd.DataFrame(
        {
            "unique_key": probes.unique_key[probe_idx],
            "earlier_key": targets.unique_key[target_idx],
            "earlier_second": targets.second[target_idx],
        }
    )
