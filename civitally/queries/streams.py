"""Queries that replay the recorded feed through each streaming job, with a mid-stream restart."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civitally.plans import training
from civitally.queries.sql_terms import (
    ARRIVALS,
    BACKFILLED,
    HISTORY,
    SERVICE,
    metrics_mart,
    typed_table,
    with_day_total,
)
from civitally.queries.warehouse_runs import (
    build_backfilled_warehouse,
    read_metrics_with_day_total,
)
from civitally.sources.dataset import read_requests, read_table
from civitally.storage import tables
from civitally.storage.scratch import spread
from civitally.storage.warehouse import Warehouse
from civitally.streaming import follow_ups, loads, monitors, scoring
from civitally.streaming.replay import replay
from civitally.streaming.runner import FileStreamSource

_FIRST_ARRIVAL_PER_KEY = "QUALIFY turn = min(turn) OVER (PARTITION BY unique_key)"


def _run_delivery_stream(
    warehouse: Warehouse,
    data_dir: str,
    job: Callable[[Warehouse, FileStreamSource], None],
) -> Warehouse:
    arrivals_df = read_table(warehouse.spark, data_dir, "raw_arrivals")
    replay(arrivals_df, "arrived_at", functools.partial(job, warehouse))
    return warehouse


def incremental_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream arrivals into a backfilled warehouse and return the typed table."""
    warehouse = build_backfilled_warehouse(spark, data_dir, marts=True)
    return _run_delivery_stream(warehouse, data_dir, loads.stream_marts).read(
        tables.REQUESTS
    )


INCREMENTAL_STREAM_SQL = f"""
    WITH {HISTORY}, {ARRIVALS},
    unseen AS (FROM keyed ANTI JOIN history USING (unique_key) {_FIRST_ARRIVAL_PER_KEY})
    {BACKFILLED} UNION ALL {typed_table("unseen", "closed_by_status")}"""


def stream_incremental_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics mart maintained by the incremental stream, including late arrivals."""
    warehouse = build_backfilled_warehouse(spark, data_dir, marts=True)
    return read_metrics_with_day_total(
        _run_delivery_stream(warehouse, data_dir, loads.stream_marts)
    )


STREAM_INCREMENTAL_MARTS_SQL = with_day_total(metrics_mart(INCREMENTAL_STREAM_SQL))


def stream_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream service pages and deduplicate requests by key, keeping the first occurrence."""
    warehouse = Warehouse.scratch(spark)
    job = functools.partial(loads.stream_service_pages, warehouse)
    pages_df = spread(
        read_table(spark, data_dir, "api_pages"), "fetch_id", "page_offset"
    )
    replay(pages_df, "fetch_id", job)
    return warehouse.read(loads.SERVICE_REQUESTS)


STREAM_API_INGEST_SQL = f"""
    WITH {SERVICE}
    SELECT unique_key, fetch_id, created_at, closed_at, agency, complaint_type, status, borough
    FROM service WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetch_id, page_offset, position) = 1
    """


def stream_request_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each request's current state; a stale update never reopens a closed request."""
    warehouse = _run_delivery_stream(
        Warehouse.scratch(spark), data_dir, loads.stream_current_state
    )
    return warehouse.read(loads.CURRENT_REQUESTS)


STREAM_REQUEST_UPSERT_SQL = f"""
    WITH {ARRIVALS}
    SELECT unique_key, arrival_id, created_at, closed_at, status, agency, complaint_type, borough,
        min(arrived_at) OVER w AS first_arrived_at, count(*) OVER w AS deliveries
    FROM keyed WINDOW w AS (PARTITION BY unique_key)
    QUALIFY row_number() OVER (w ORDER BY closed_by_status DESC, turn DESC) = 1"""


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per borough in 24-hour windows that slide every six hours."""
    warehouse = Warehouse.scratch(spark)
    _run_delivery_stream(warehouse, data_dir, monitors.stream_sliding_demand)
    return warehouse.read(monitors.SLIDING_DEMAND)


STREAM_SLIDING_DEMAND_SQL = f"""
    WITH {ARRIVALS},
    firsts AS (FROM keyed WHERE created_at IS NOT NULL {_FIRST_ARRIVAL_PER_KEY}),
    placed AS (
        SELECT clean_borough,
            created_date + to_hours(6 * (hour(created_at) // 6 - back)) AS window_start
        FROM firsts, range(4) r(back))
    SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, clean_borough AS borough,
        count(*) AS requests_count
    FROM placed GROUP BY ALL"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily arrivals per agency, including unparseable rows and unknown complaint types."""
    job = functools.partial(
        monitors.stream_feed_health, history=read_requests(spark, data_dir)
    )
    return _run_delivery_stream(Warehouse.scratch(spark), data_dir, job).read(
        monitors.FEED_HEALTH
    )


STREAM_FEED_HEALTH_SQL = f"""
    WITH {HISTORY}, {ARRIVALS}
    SELECT arrived_at::DATE AS arrival_date, agency, count(*) AS arrived_rows,
        count(*) - count(unique_key) AS bad_key, count(*) - count(created_at) AS bad_created,
        count(*) FILTER (unique_key IN (SELECT unique_key FROM history)) AS updates_to_history,
        count(complaint_type)
            - count(*) FILTER (complaint_type IN (SELECT complaint_type FROM history))
            AS unknown_type
    FROM arrivals GROUP BY 1, 2"""


def stream_closure_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request that arrived open to its first closing event within 30 days."""
    job = follow_ups.stream_closure_pairs
    return _run_delivery_stream(Warehouse.scratch(spark), data_dir, job).read(
        follow_ups.CLOSURE_PAIRS
    )


STREAM_CLOSURE_MATCHING_SQL = f"""
    WITH {ARRIVALS},
    openings AS (FROM keyed {_FIRST_ARRIVAL_PER_KEY}),
    closings AS (FROM keyed WHERE closed_by_status {_FIRST_ARRIVAL_PER_KEY})
    SELECT unique_key, o.agency, o.arrival_id AS opening_arrival_id,
        c.arrival_id AS closing_arrival_id,
        epoch(c.arrived_at - o.arrived_at) / 3600 AS shown_open_hours, c.closed_at
    FROM openings o JOIN closings c USING (unique_key)
    WHERE NOT o.closed_by_status AND shown_open_hours <= 720"""


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time an open request went seven days without an update."""
    job = follow_ups.stream_overdue_alerts
    warehouse = _run_delivery_stream(Warehouse.scratch(spark), data_dir, job)
    return warehouse.read(follow_ups.OVERDUE_ALERTS)


STREAM_OVERDUE_ALERTS_SQL = f"""
    WITH {ARRIVALS}
    SELECT arrival_id, unique_key, agency, status, arrived_at + INTERVAL 168 HOUR AS due_at
    FROM keyed WINDOW w AS (PARTITION BY unique_key ORDER BY turn)
    QUALIFY NOT bool_or(closed_by_status) OVER w
        AND coalesce(lead(arrived_at) OVER w > due_at, true) AND due_at < max(arrived_at) OVER ()"""


def stream_address_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed requests by address with a two-hour gap and return the final bursts."""
    warehouse = Warehouse.scratch(spark)
    _run_delivery_stream(warehouse, data_dir, monitors.stream_address_bursts)
    return warehouse.read(monitors.ADDRESS_BURSTS)


STREAM_ADDRESS_BURSTS_SQL = f"""
    WITH {ARRIVALS},
    firsts AS (FROM keyed WHERE created_at IS NOT NULL AND address IS NOT NULL {_FIRST_ARRIVAL_PER_KEY}),
    spaced AS (
        SELECT *, created_at - lag(created_at) OVER (PARTITION BY address ORDER BY created_at)
            >= INTERVAL 120 MINUTE AS breaks
        FROM firsts),
    numbered AS (
        SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY address ORDER BY created_at) AS burst
        FROM spaced)
    SELECT address, min(created_at) AS burst_start, max(created_at) AS burst_end,
        count(*) AS requests_count, min(unique_key) AS first_key
    FROM numbered GROUP BY address, burst HAVING count(*) >= 2"""


def stream_filing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history, then predict each streamed request's response hours and late risk."""
    warehouse = Warehouse.scratch(spark)
    history_df = read_requests(spark, data_dir)
    training.train_response_time_model(warehouse, history_df)
    training.train_late_risk_model(warehouse, history_df)
    _run_delivery_stream(warehouse, data_dir, scoring.stream_filing_scores)
    return warehouse.read(scoring.FILING_SCORES)
