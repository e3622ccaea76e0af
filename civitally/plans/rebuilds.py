"""Full rebuilds of the typed table and the marts.

Each job reads its source table from the warehouse unless an input DataFrame is provided.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from civitally.functions.text import BOROUGH_LABELS
from civitally.operators import marts
from civitally.operators.requests import ClosedRule, type_requests
from civitally.plans.run_log import log_rows
from civitally.storage import tables
from civitally.storage.warehouse import Warehouse, to_sql_literal

log = logging.getLogger(__name__)

TRAINING_SERIES_QUERY = """
    SELECT CAST(target_date AS timestamp_ntz) AS target_ts, double(total_requests) AS total_requests
    FROM {totals} WHERE target_date IS NOT NULL"""


def backfill_requests(warehouse: Warehouse, raw: DataFrame | None = None) -> Row:
    """Rebuild the typed table from the full raw history; return its date range and row count."""
    history = warehouse.read(tables.RAW_REQUESTS) if raw is None else raw
    typed = type_requests(history, ClosedRule.TIMESTAMP)
    stored = warehouse.replace(tables.REQUESTS, typed, by_month=raw is None)
    coverage = marts.date_coverage(stored).first()
    log.info("The typed table runs from %s to %s and has %d rows", *coverage)
    return coverage


def rebuild_metrics(
    warehouse: Warehouse, requests: DataFrame | None = None
) -> DataFrame:
    """Rebuild the metrics mart and publish its location view; return the boroughs and labels."""
    requests = warehouse.read(tables.REQUESTS) if requests is None else requests
    warehouse.replace(tables.DAILY_METRICS, marts.daily_metrics(requests))
    view = publish_location_view(warehouse)
    labels = marts.distinct_values(view, ["borough", "borough_location"])
    return log_rows(labels, "The map shows borough %s as %s")


def rebuild_totals(
    warehouse: Warehouse, requests: DataFrame | None = None
) -> DataFrame:
    """Rebuild the daily totals, publish the training view, and return the stored totals."""
    requests = warehouse.read(tables.REQUESTS) if requests is None else requests
    totals = warehouse.replace(tables.DAILY_TOTALS, marts.daily_totals(requests))
    publish_training_view(warehouse)
    return totals


def rebuild_marts(warehouse: Warehouse) -> None:
    """Rebuild both marts and their views with a single scan of the typed table."""
    rebuild_metrics(warehouse)
    totals = marts.totals_from_metrics(warehouse.read(tables.DAILY_METRICS))
    warehouse.replace(tables.DAILY_TOTALS, totals)
    publish_training_view(warehouse)


def publish_location_view(warehouse: Warehouse) -> DataFrame:
    """Publish a view of the metrics mart with a geocodable borough label."""
    when_clauses = " ".join(
        f"WHEN {to_sql_literal(name)} THEN {to_sql_literal(label)}"
        for name, label in BOROUGH_LABELS.items()
    )
    columns = ", ".join(tables.DAILY_METRICS.columns)
    location_expr = f"CASE borough {when_clauses} ELSE borough END AS borough_location"
    return warehouse.publish_view(
        tables.BOROUGH_METRICS_VIEW,
        f"SELECT {columns}, {location_expr} FROM {{metrics}}",
        metrics=tables.DAILY_METRICS,
    )


def publish_training_view(warehouse: Warehouse) -> DataFrame:
    """Publish the daily totals as a time series view for model training."""
    return warehouse.publish_view(
        tables.TRAINING_SERIES_VIEW, TRAINING_SERIES_QUERY, totals=tables.DAILY_TOTALS
    )
