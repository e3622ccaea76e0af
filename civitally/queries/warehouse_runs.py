"""Queries that build and update the typed table and the marts, and return the stored results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civitally.operators.requests import ClosedRule, type_requests
from civitally.operators.series import distinct_days
from civitally.plans import end_to_end, handover, maintenance, nightly, rebuilds
from civitally.queries.csv_files import restore_export
from civitally.queries.service_feed import load_recorded_service
from civitally.queries.sql_terms import (
    ARRIVALS,
    BACKFILLED,
    EXPORT,
    HISTORY,
    SERVICE,
    map_label,
    metrics_mart,
    totals_mart,
    typed_table,
    with_day_total,
)
from civitally.sources.dataset import read_received, read_requests, read_table
from civitally.sources.service import ReplayedService
from civitally.storage import tables
from civitally.storage.warehouse import Warehouse

# Cutover date from the historical data to the nightly feed.
HANDOVER_DAY = dt.date(2024, 12, 31)


def build_backfilled_warehouse(
    spark: SparkSession, data_dir: str, marts: bool = False
) -> Warehouse:
    """Create a scratch warehouse and backfill its typed table and, optionally, its marts."""
    warehouse = Warehouse.scratch(spark)
    rebuilds.backfill_requests(warehouse, read_table(spark, data_dir, "raw_requests"))
    if marts:
        rebuilds.rebuild_marts(warehouse)
    return warehouse


def read_metrics_with_day_total(warehouse: Warehouse) -> DataFrame:
    """Read the metrics mart and left join each date's request count from the daily totals."""
    totals_df = warehouse.read(tables.DAILY_TOTALS).selectExpr(
        "target_date AS metric_date", "total_requests AS day_total"
    )
    return warehouse.read(tables.DAILY_METRICS).join(totals_df, "metric_date", "left")


def typed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed table rebuilt from the full raw history."""
    return build_backfilled_warehouse(spark, data_dir).read(tables.REQUESTS)


TYPED_BACKFILL_SQL = f"WITH {HISTORY} {BACKFILLED}"


def daily_metrics_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metrics mart and return the view that adds borough map labels."""
    warehouse = Warehouse.scratch(spark)
    rebuilds.rebuild_metrics(warehouse, read_requests(spark, data_dir))
    return warehouse.read_view(tables.BOROUGH_METRICS_VIEW)


DAILY_METRICS_REBUILD_SQL = f"""
    WITH {HISTORY}
    SELECT *, {map_label("borough")} AS borough_location FROM ({metrics_mart(BACKFILLED)})"""


def daily_totals_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily totals and join them to the training view on date."""
    warehouse = Warehouse.scratch(spark)
    totals_df = rebuilds.rebuild_totals(warehouse, read_requests(spark, data_dir))
    series_df = warehouse.read_view(tables.TRAINING_SERIES_VIEW).selectExpr(
        "date(target_ts) AS target_date", "target_ts", "total_requests AS target_value"
    )
    return totals_df.join(series_df, "target_date")


DAILY_TOTALS_BUILD_SQL = f"""
    WITH {HISTORY}
    SELECT *, target_date::TIMESTAMP AS target_ts, total_requests::DOUBLE AS target_value
    FROM ({totals_mart("FROM history")})"""


def daily_request_load(
    spark: SparkSession, data_dir: str, day: dt.date = HANDOVER_DAY
) -> DataFrame:
    """Return the backfilled typed table after appending one day's new requests."""
    warehouse = build_backfilled_warehouse(spark, data_dir)
    nightly.load_day(warehouse, day, read_received(spark, data_dir))
    return warehouse.read(tables.REQUESTS)


_RECEIVED = (
    f"{HISTORY}, {ARRIVALS}, received AS (FROM history UNION ALL BY NAME FROM arrivals)"
)

DAILY_REQUEST_LOAD_SQL = f"""
    WITH {_RECEIVED},
    unseen AS (
        FROM received ANTI JOIN history USING (unique_key)
        WHERE created_date = DATE '{HANDOVER_DAY}')
    {BACKFILLED} UNION ALL {typed_table("unseen", "closed_by_status")}"""


def strict_daily_load(
    spark: SparkSession, data_dir: str, day: dt.date = HANDOVER_DAY
) -> DataFrame:
    """Return the typed table after a daily load that deduplicates new rows and skips null keys."""
    warehouse = build_backfilled_warehouse(spark, data_dir)
    nightly.load_day(warehouse, day, read_received(spark, data_dir), strict=True)
    return warehouse.read(tables.REQUESTS)


_LATEST_STATE_PER_KEY = """
    QUALIFY unique_key IS NOT NULL AND 1 = row_number() OVER (PARTITION BY unique_key
        ORDER BY closed_at DESC, created_at DESC, status, agency, complaint_type, borough,
            agency_name, descriptor, incident_zip, latitude, longitude)"""

STRICT_DAILY_LOAD_SQL = f"""
    WITH {_RECEIVED},
    unseen AS (
        FROM received ANTI JOIN history USING (unique_key)
        WHERE created_date = DATE '{HANDOVER_DAY}' {_LATEST_STATE_PER_KEY})
    {BACKFILLED} UNION ALL {typed_table("unseen", "closed_by_status")}"""


def load_day(
    spark: SparkSession, data_dir: str, day: dt.date = HANDOVER_DAY
) -> DataFrame:
    """Load the same day twice from the stored raw table into an initially empty typed table.

    The second load appends only the rows with a null key.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.append(tables.RAW_REQUESTS, read_received(spark, data_dir))
    nightly.load_day(warehouse, day)
    nightly.load_day(warehouse, day)
    return warehouse.read(tables.REQUESTS)


LOAD_DAY_SQL = f"""
    WITH {_RECEIVED},
    once AS (
        {typed_table("received", "closed_by_status")} WHERE created_date = DATE '{HANDOVER_DAY}')
    FROM once UNION ALL FROM once WHERE unique_key IS NULL"""


def _build_refreshed_warehouse(
    spark: SparkSession, data_dir: str, day: dt.date
) -> Warehouse:
    warehouse = build_backfilled_warehouse(spark, data_dir, marts=True)
    arrivals_df = type_requests(
        read_table(spark, data_dir, "raw_arrivals"), ClosedRule.STATUS
    )
    warehouse.append(tables.REQUESTS, arrivals_df)
    nightly.refresh_day(warehouse, day)
    return warehouse


def daily_mart_refresh(
    spark: SparkSession, data_dir: str, day: dt.date = HANDOVER_DAY
) -> DataFrame:
    """Append all arrivals to the typed table, refresh only ``day`` and return the metrics mart."""
    return read_metrics_with_day_total(_build_refreshed_warehouse(spark, data_dir, day))


_REFRESHED = f"""{BACKFILLED} UNION ALL
    {typed_table("arrivals", "closed_by_status")} WHERE created_date = DATE '{HANDOVER_DAY}'"""

DAILY_MART_REFRESH_SQL = (
    f"WITH {HISTORY}, {ARRIVALS} {with_day_total(metrics_mart(_REFRESHED))}"
)


def refresh_day(
    spark: SparkSession, data_dir: str, day: dt.date = HANDOVER_DAY
) -> DataFrame:
    """Return the daily totals after the same refresh as in ``daily_mart_refresh``."""
    return _build_refreshed_warehouse(spark, data_dir, day).read(tables.DAILY_TOTALS)


REFRESH_DAY_SQL = f"WITH {HISTORY}, {ARRIVALS} {totals_mart(_REFRESHED)}"


def mart_consistency_audit(
    spark: SparkSession, data_dir: str, day: dt.date = HANDOVER_DAY
) -> DataFrame:
    """Return the dates whose marts are still stale after the refresh in ``daily_mart_refresh``."""
    return maintenance.audit_marts(_build_refreshed_warehouse(spark, data_dir, day))


MART_CONSISTENCY_AUDIT_SQL = f"""
    WITH {_RECEIVED}
    SELECT created_date AS metric_date, count(*) AS typed_requests,
        count(*) - count(arrival_id) AS metrics_requests, metrics_requests AS totals_requests,
        count(DISTINCT [clean_borough, complaint_type]) FILTER (arrival_id IS NOT NULL)
            AS stale_groups
    FROM received WHERE created_date <> DATE '{HANDOVER_DAY}'
    GROUP BY created_date HAVING stale_groups > 0"""


def daily_etl(
    spark: SparkSession, data_dir: str, day: dt.date = HANDOVER_DAY
) -> DataFrame:
    """Run one nightly load and refresh on a backfilled warehouse and return the metrics mart."""
    warehouse = build_backfilled_warehouse(spark, data_dir, marts=True)
    nightly.daily_etl(warehouse, day, read_received(spark, data_dir))
    return read_metrics_with_day_total(warehouse)


DAILY_ETL_SQL = with_day_total(metrics_mart(DAILY_REQUEST_LOAD_SQL))


def _build_caught_up_warehouse(
    spark: SparkSession, data_dir: str, first_day: dt.date
) -> Warehouse:
    warehouse = build_backfilled_warehouse(spark, data_dir, marts=True)
    received_df = read_received(spark, data_dir)
    if last_day := received_df.selectExpr("date(max(arrived_at))").first()[0]:
        nightly.catch_up(warehouse, first_day, last_day, received_df)
    return warehouse


def nightly_etl_catch_up(
    spark: SparkSession, data_dir: str, first_day: dt.date = HANDOVER_DAY
) -> DataFrame:
    """Return the metrics mart after all nightly runs from ``first_day`` to the last arrival."""
    return _build_caught_up_warehouse(spark, data_dir, first_day).read(
        tables.DAILY_METRICS
    )


_EARLIEST_DATE_PER_KEY = """
    QUALIFY unique_key IS NULL OR created_date = min(created_date) OVER (PARTITION BY unique_key)"""

_CAUGHT_UP = f"""{_RECEIVED},
    loaded AS (
        FROM received ANTI JOIN history USING (unique_key)
        WHERE created_date BETWEEN DATE '{HANDOVER_DAY}'
                AND (SELECT max(arrived_at)::DATE FROM arrivals)
            AND (arrived_at IS NULL OR arrived_at < created_date + INTERVAL 27 HOUR)
        {_EARLIEST_DATE_PER_KEY}),
    caught_up AS ({BACKFILLED} UNION ALL {typed_table("loaded", "closed_by_status")})"""

NIGHTLY_ETL_CATCH_UP_SQL = f"WITH {_CAUGHT_UP} {metrics_mart('FROM caught_up')}"


def late_request_sweep(
    spark: SparkSession, data_dir: str, first_day: dt.date = HANDOVER_DAY
) -> DataFrame:
    """Load late-arriving requests missed by the nightly catch-up and return the metrics mart."""
    warehouse = _build_caught_up_warehouse(spark, data_dir, first_day)
    nightly.sweep(warehouse, read_received(spark, data_dir))
    return read_metrics_with_day_total(warehouse)


_SWEPT = f"FROM caught_up UNION ALL {typed_table('missed', 'closed_by_status')}"

LATE_REQUEST_SWEEP_SQL = f"""
    WITH {_CAUGHT_UP},
    missed AS (FROM received ANTI JOIN caught_up USING (unique_key) {_LATEST_STATE_PER_KEY})
    {with_day_total(metrics_mart(_SWEPT))}"""


def export_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bulk export pipeline through forecast and backtest and return the metrics mart."""
    warehouse = Warehouse.scratch(spark)
    end_to_end.build_from_export(warehouse, restore_export(spark, data_dir))
    return read_metrics_with_day_total(warehouse)


EXPORT_TO_DASHBOARD_SQL = f"""
    WITH {EXPORT} {with_day_total(metrics_mart(typed_table("export", "closed_by_time")))}"""


def api_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse day by day from the JSON service alone and return the metrics mart."""
    warehouse = Warehouse.scratch(spark)
    end_to_end.build_from_service(warehouse, *load_recorded_service(spark, data_dir))
    return warehouse.read(tables.DAILY_METRICS)


API_TO_DASHBOARD_SQL = f"""
    WITH {SERVICE},
    loaded AS (
        FROM ingested WHERE created_date IN (SELECT request_date FROM api_pages)
        {_EARLIEST_DATE_PER_KEY})
    {metrics_mart(typed_table("loaded", "closed_by_status"))}"""


def export_to_service_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nightly load statistics for a cutover from the export to the paginated service."""
    service = ReplayedService(read_table(spark, data_dir, "api_pages"))
    request_dates = distinct_days(service.fetches(), "request_date")
    export = restore_export(spark, data_dir)
    return handover.hand_over(Warehouse.scratch(spark), export, service, request_dates)


EXPORT_TO_SERVICE_HANDOVER_SQL = f"""
    WITH RECURSIVE {EXPORT}, {SERVICE},
    sizes AS MATERIALIZED (
        SELECT fetch_id, page_offset, page_limit, len(records) AS size FROM checked_pages),
    asks AS (
        SELECT fetch_id, min(request_date) AS night, 0::BIGINT AS page_offset
        FROM api_pages GROUP BY fetch_id
        UNION ALL
        SELECT fetch_id, night, page_offset + page_limit
        FROM asks JOIN sizes USING (fetch_id, page_offset) WHERE page_limit BETWEEN 1 AND size),
    fetches AS (
        SELECT fetch_id, night, count(*) AS pages, count(*) FILTER (size < page_limit) > 0 AS ended
        FROM asks LEFT JOIN sizes USING (fetch_id, page_offset) GROUP BY ALL),
    fetched AS (
        SELECT unique_key, created_date, night FROM service JOIN asks USING (fetch_id, page_offset)
        WHERE fetch_id IN (SELECT fetch_id FROM fetches WHERE ended)),
    loaded AS (
        FROM (SELECT unique_key, created_date FROM export
              UNION ALL SELECT unique_key, created_date FROM fetched WHERE night <= created_date)
        ANTI JOIN export USING (unique_key)
        WHERE created_date IN (SELECT night FROM fetches) {_EARLIEST_DATE_PER_KEY})
    SELECT night AS request_date, sum(pages)::BIGINT AS pages_asked,
        count(*) FILTER (NOT ended) AS failed_fetches,
        (SELECT count(*) FROM fetched WHERE fetched.night = fetches.night) AS ingested_rows,
        (SELECT count(*) FROM loaded WHERE created_date = night) AS appended_rows,
        (SELECT count(*) FROM (FROM loaded UNION ALL BY NAME FROM export)
         WHERE created_date = night) AS day_total
    FROM fetches GROUP BY night"""
