"""Publish reports from warehouse tables for dashboards and SQL users.

Reports read the typed table when it has the required columns, which avoids parsing and includes
streamed and restated requests. Reports that need addresses or the original text read the raw table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from civitally.models.forecast import forecast_chart_series
from civitally.operators import (
    addresses,
    centres,
    demand,
    grids,
    lateness,
    marts,
    proximity,
    quality,
    service_levels,
)
from civitally.operators.requests import parse_requests
from civitally.plans.forecasting import FORECAST_RESULTS
from civitally.storage import tables
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class Report(NamedTuple):
    """A report's operator and its source tables, in argument order."""

    compute: Callable[..., DataFrame]
    sources: tuple[Table, ...]


def backlog_clearance(requests: DataFrame) -> DataFrame:
    """Estimate how many open requests each agency will close within a week and a month."""
    return service_levels.backlog_clearance(service_levels.closure_survival(requests))


_OPERATORS_BY_SOURCES = {
    (tables.DAILY_METRICS,): [marts.borough_map_totals, marts.daily_trend],
    (tables.DAILY_TOTALS, FORECAST_RESULTS): [forecast_chart_series],
    (tables.REQUESTS,): [
        centres.demand_centres,
        demand.demand_shifts,
        demand.demand_spikes,
        demand.hour_weekday_profile,
        demand.monthly_rollup,
        demand.rolling_demand,
        demand.top_complaints,
        demand.year_over_year_change,
        grids.grid_density,
        grids.hotspot_regions,
        lateness.lateness_by_zip,
        lateness.lateness_change,
        proximity.incident_clusters,
        proximity.nearby_duplicate_reports,
        quality.closed_rule_disagreement,
        quality.complaint_type_spellings,
        quality.series_gaps,
        service_levels.backlog_aging,
        service_levels.closure_cohorts,
        service_levels.closure_survival,
        service_levels.open_backlog_daily,
        service_levels.response_time_percentiles,
        backlog_clearance,
    ],
    (tables.RAW_REQUESTS,): [
        addresses.address_episodes,
        addresses.chronic_addresses,
        addresses.complaint_cooccurrence,
        addresses.recurrence_after_closure,
        quality.borough_repair_by_zip,
        quality.coordinate_repair,
        quality.raw_quality_report,
        service_levels.queue_depth_at_filing,
        service_levels.slow_request_outliers,
    ],
    (tables.RAW_PAYLOADS,): [
        quality.landing_replay_audit,
        quality.payload_schema_drift,
    ],
}

REPORTS = {
    operator.__name__: Report(operator, sources)
    for sources, operators in _OPERATORS_BY_SOURCES.items()
    for operator in operators
}


def table_of(name: str) -> Table:
    """Return the output table for the named report."""
    return Table("reports", name)


def publish_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Compute one of ``REPORTS`` from the warehouse, overwrite its table, and return the result."""

    def read_source(source: Table) -> DataFrame:
        df = warehouse.read(source)
        return parse_requests(df) if source == tables.RAW_REQUESTS else df

    report = REPORTS[name]
    published = warehouse.replace(
        table_of(name), report.compute(*map(read_source, report.sources))
    )
    log.info("Published %s", warehouse.identifier(table_of(name)))
    return published
