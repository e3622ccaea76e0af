"""Bootstrap a warehouse from a bulk export and load incrementally from the overlapping service."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from civitally.plans import rebuilds
from civitally.plans.csv_loads import load_export
from civitally.plans.nightly import run_nightly_loads
from civitally.plans.service_loads import LATE_SUFFIX, ingest_pages, unfetched_days
from civitally.sources.pages import summarize_paged_fetches, parse_pages
from civitally.sources.service import LiveService, ReplayedService
from civitally.storage import tables
from civitally.storage.scratch import materialize, create_small_dataframe
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse

BULK_LOAD = Table(
    "ops", "handover_bulk_load", "folder string, raw_rows bigint", by_load=True
)
FETCH_ATTEMPTS = Table(
    "ops",
    "fetch_attempts",
    "fetch_id bigint, request_date date, pages bigint, is_complete boolean",
)
NIGHTLY_SUMMARY = Table("ops", "handover_nights")


def hand_over(
    warehouse: Warehouse,
    export_folder: str,
    service: LiveService | ReplayedService,
    days: Collection[dt.date],
) -> DataFrame:
    """Load the export if needed, run the nightly loads for ``days`` and return their summary.

    All days are fetched in parallel, but the result matches sequential nightly runs: a record
    returned by a later day's fetch is late-arriving and is left for a later backfill. The job is
    safe to interrupt and rerun at any point, including with additional days. A day without a
    complete fetch remains pending.
    """
    if not warehouse.loads(BULK_LOAD):
        audit_rows = [(export_folder, load_export(warehouse, export_folder))]
        rebuilds.backfill_requests(warehouse)
        rebuilds.rebuild_marts(warehouse)
        warehouse.append(
            BULK_LOAD,
            create_small_dataframe(warehouse.spark, audit_rows, BULK_LOAD.schema),
        )
    if pending_days := unfetched_days(warehouse, days):
        pages = materialize(parse_pages(service.pages(pending_days)))
        fetch_results = materialize(summarize_paged_fetches(pages))
        warehouse.merge(FETCH_ATTEMPTS, fetch_results, ["fetch_id"])
        ingest_pages(warehouse, pages, fetch_results, late_apart=True)
    raw_requests = warehouse.read_months(tables.RAW_REQUESTS, days)
    on_time_rows = raw_requests.filter(~col(tables.LOAD_COLUMN).endswith(LATE_SUFFIX))
    run_nightly_loads(
        warehouse, days, on_time_rows, incomplete=unfetched_days(warehouse, days)
    )
    return warehouse.replace(NIGHTLY_SUMMARY, _summarize_nightly_runs(warehouse))


def _summarize_nightly_runs(warehouse: Warehouse) -> DataFrame:
    """Aggregate metrics for each nightly run from the control tables and daily totals."""

    def sum_by_day(
        table: Table, date_col: str, count_col: str, alias: str
    ) -> DataFrame:
        grouped = warehouse.read(table).groupBy(col(date_col).alias("request_date"))
        return grouped.agg(F.sum(count_col).alias(alias))

    summary = (
        warehouse.read(FETCH_ATTEMPTS)
        .groupBy("request_date")
        .agg(
            F.sum("pages").alias("pages_asked"),
            count_if(~col("is_complete")).alias("failed_fetches"),
        )
    )
    for daily_metric in (
        sum_by_day(
            tables.INGESTED_FETCHES, "request_date", "rows_added", "ingested_rows"
        ),
        sum_by_day(tables.LOADED_DAYS, "day", "rows_added", "appended_rows"),
        sum_by_day(tables.DAILY_TOTALS, "target_date", "total_requests", "day_total"),
    ):
        summary = summary.join(daily_metric, "request_date", "left")
    return summary.fillna(0)
