"""Spatial aggregation of requests on square grids, for heat maps and hotspot detection."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, explode, expr, lit

from civitally.functions.geo import grid_cell
from civitally.operators.components import find_component_roots
from civitally.operators.requests import filter_located

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def grid_density(
    requests: DataFrame, resolutions: Sequence[int] = (32, 128, 512)
) -> DataFrame:
    """Return the request count and top complaint type per cell at each resolution.

    Resolutions are in cells per degree. Requests are counted once, on the finest grid, so every
    coarser resolution must divide the finest evenly.
    """
    max_resolution = max(resolutions)
    if any(max_resolution % resolution for resolution in resolutions):
        raise ValueError("Every resolution must divide the finest one")

    def rescale(axis: str) -> str:
        return f"int(floor({axis} * cells_per_degree / {max_resolution})) AS {axis}"

    non_null_filter = "FILTER (WHERE complaint_type IS NOT NULL)"
    top_type_expr = (
        f"min_by(complaint_type, (-total, complaint_type)) {non_null_filter}"
    )
    return (
        filter_located(requests)
        .groupBy(*grid_cell(max_resolution), "complaint_type")
        .agg(count("*").alias("total"))
        .withColumn("cells_per_degree", explode(lit(list(resolutions))))
        .selectExpr(
            "cells_per_degree",
            rescale("cell_y"),
            rescale("cell_x"),
            "complaint_type",
            "total",
        )
        .groupBy("cells_per_degree", "cell_y", "cell_x", "complaint_type")
        .agg(F.sum("total").alias("total"))
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            expr("sum(total) AS requests_count"),
            expr(f"{top_type_expr} AS top_complaint_type"),
            expr(f"coalesce(max(total) {non_null_filter}, 0) AS top_count"),
        )
    )


def _label_regions(cells: pd.DataFrame) -> pd.DataFrame:
    """Label each cell with the first cell, in row-major order, of its connected component."""
    cells = cells.sort_values(["cell_y", "cell_x"], ignore_index=True)
    y = cells.cell_y.to_numpy()
    x = cells.cell_x.to_numpy()
    index = pd.MultiIndex.from_arrays([y, x])
    neighbours = np.concatenate(
        [
            index.get_indexer(pd.MultiIndex.from_arrays([y + dy, x + dx]))
            for dy, dx in _FORWARD_NEIGHBOURS
        ]
    )
    edge_indices = np.flatnonzero(neighbours >= 0)
    roots = find_component_roots(
        edge_indices % len(cells), neighbours[edge_indices], len(cells)
    )
    return cells.assign(region_y=y[roots], region_x=x[roots])


def hotspot_regions(requests: DataFrame, cells_per_degree: int = 256) -> DataFrame:
    """Group each agency's cells with above-average request counts into 8-connected regions.

    The city's bounding box has about 132,000 cells at the default resolution, regardless of
    request volume, so a single task can label all of an agency's aggregated cells.
    """
    agency_window = Window.partitionBy("agency")
    region_window = Window.partitionBy("agency", "region_y", "region_x")
    cell_schema = "agency string, cell_y int, cell_x int, requests_count bigint"
    return (
        filter_located(requests.where("agency IS NOT NULL"))
        .groupBy("agency", *grid_cell(cells_per_degree))
        .agg(count("*").alias("requests_count"))
        .withColumn("usual", avg("requests_count").over(agency_window))
        .where("requests_count > usual")
        .drop("usual")
        .groupBy("agency")
        .applyInPandas(_label_regions, f"{cell_schema}, region_y int, region_x int")
        .withColumns(
            {
                "region_cells": count("*").over(region_window),
                "region_requests": F.sum("requests_count").over(region_window),
            }
        )
    )
