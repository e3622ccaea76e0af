"""End-to-end warehouse builds from an export or the service, and table registration."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from civitally.plans import forecasting, rebuilds, reports, star_schema
from civitally.plans.csv_loads import load_export
from civitally.plans.nightly import run_nightly_loads
from civitally.plans.service_loads import ingest_days, unfetched_days
from civitally.sources.service import Service
from civitally.storage import tables
from civitally.storage.warehouse import Warehouse


def build_from_export(warehouse: Warehouse, folder: str) -> None:
    """Build the raw and typed tables, marts, views, forecast and backtest from export files.

    Every stage overwrites its tables, so an interrupted job can simply be rerun.
    """
    load_export(warehouse, folder)
    rebuilds.backfill_requests(warehouse)
    rebuilds.rebuild_marts(warehouse)
    forecasting.run_forecast(warehouse)
    forecasting.run_backtest(warehouse)


def build_from_service(
    warehouse: Warehouse, service: Service, days: Collection[dt.date]
) -> list[dt.date]:
    """Build the raw and typed tables, marts, views and forecast from the service for ``days``.

    Control tables track the ingested and loaded days, so reruns are incremental: they resume
    after an interruption and retry days whose fetch failed. Returns the days that still have no
    complete fetch.
    """
    if pending_days := unfetched_days(warehouse, days):
        ingest_days(warehouse, service, pending_days)
    missing_days = unfetched_days(warehouse, days)
    run_nightly_loads(warehouse, days, incomplete=missing_days)
    rebuilds.publish_location_view(warehouse)
    forecasting.run_forecast(warehouse)
    return sorted(missing_days)


def register_tables(warehouse: Warehouse) -> None:
    """Register the main tables, views and reports in a new session so that SQL can query them."""
    core_tables = [tables.RAW_REQUESTS, tables.RAW_PAYLOADS, tables.REQUESTS]
    core_tables += [forecasting.FORECAST_RESULTS, forecasting.FORECAST_TRACKING]
    for table in [
        *core_tables,
        *forecasting.EVAL_TABLES,
        *map(reports.table_of, reports.REPORTS),
    ]:
        if table.schema or warehouse.has(table):
            warehouse.read(table)
    rebuilds.publish_location_view(warehouse)
    rebuilds.publish_training_view(warehouse)
    if warehouse.has(forecasting.EVAL_CONFIG):
        forecasting.publish_eval_training_view(warehouse)
    if warehouse.has(star_schema.FACTS):
        star_schema.publish_star_view(warehouse)
