"""Queries for duplicate, late-arriving and multi-source requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civitally.operators import changes
from civitally.operators.joins import hint_hash_join
from civitally.operators.requests import parse_requests
from civitally.plans import maintenance
from civitally.queries.sql_terms import (
    ARRIVALS,
    EXPORT,
    HISTORY,
    RAW,
    SERVICE,
    mean_hours,
)
from civitally.queries.warehouse_runs import build_backfilled_warehouse
from civitally.sources.csv_export import data_records, export_to_raw
from civitally.sources.dataset import (
    read_arrivals,
    read_received,
    read_requests,
    read_table,
)
from civitally.storage import tables
from civitally.storage.warehouse import Warehouse

# The creation date range that the bulk export is expected to cover.
EXPORT_PERIOD = (dt.date(2024, 11, 1), dt.date(2025, 3, 31))

_LAST_ARRIVALS_CTE = (
    "winners AS (FROM keyed QUALIFY turn = max(turn) OVER (PARTITION BY unique_key))"
)


def strict_request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, keeping the latest state per key."""
    raw = read_table(spark, data_dir, "raw_requests")
    return maintenance.deduplicate_history(Warehouse.scratch(spark), raw)


STRICT_REQUEST_DEDUP_SQL = f"""
    WITH {HISTORY}
    SELECT unique_key, created_at, closed_at, status, agency, complaint_type, borough,
        count(*) OVER (PARTITION BY unique_key) AS copies
    FROM history WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key
        ORDER BY closed_at DESC, created_at DESC, status, agency, complaint_type, borough) = 1"""


def request_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all arrivals into the typed table, and return each row with its merge action."""
    warehouse = build_backfilled_warehouse(spark, data_dir)
    maintenance.upsert_requests(warehouse, read_table(spark, data_dir, "raw_arrivals"))
    time_columns = ["created_at", "closed_at"]
    text_columns = ["agency", "complaint_type", "status", "borough"]
    return (
        warehouse.read(tables.REQUESTS)
        .select("unique_key", *time_columns, *text_columns, "response_time_hours")
        .join(
            hint_hash_join(warehouse.read(maintenance.LAST_MERGE)), "unique_key", "left"
        )
        .fillna("kept", ["merge_action"])
    )


REQUEST_UPSERT_SQL = f"""
    WITH {HISTORY}, {ARRIVALS}, {_LAST_ARRIVALS_CTE}
    SELECT unique_key, created_at, closed_at, agency, complaint_type, status, borough,
        hours AS response_time_hours, arrival_id, merge_action
    FROM (
        SELECT *, 'kept' AS merge_action FROM history ANTI JOIN winners USING (unique_key)
        UNION ALL BY NAME
        SELECT *, 'updated' AS merge_action FROM winners SEMI JOIN history USING (unique_key)
        UNION ALL BY NAME
        SELECT *, 'inserted' AS merge_action FROM winners ANTI JOIN history USING (unique_key))"""


def mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart groups whose metrics change after merging late and updated requests."""
    warehouse = build_backfilled_warehouse(spark, data_dir, marts=True)
    return maintenance.restate_marts(
        warehouse, read_table(spark, data_dir, "raw_arrivals")
    )


MART_RESTATEMENT_SQL = f"""
    WITH {HISTORY}, {ARRIVALS}, {_LAST_ARRIVALS_CTE},
    states AS (
        SELECT *, false AS is_new FROM history
        UNION ALL BY NAME SELECT *, true AS is_new FROM history ANTI JOIN winners USING (unique_key)
        UNION ALL BY NAME SELECT *, true AS is_new FROM winners)
    SELECT created_date AS metric_date, clean_borough AS borough, complaint_type,
        count(*) FILTER (NOT is_new) AS old_requests, count(*) FILTER (is_new) AS new_requests,
        count(closed_at) FILTER (NOT is_new) AS old_closed,
        count(closed_at) FILTER (is_new) AS new_closed,
        {mean_hours("if(is_new, seconds, NULL)")} AS new_avg_response_hours
    FROM states WHERE created_date IS NOT NULL GROUP BY 1, 2, 3
    HAVING old_requests <> new_requests OR old_closed <> new_closed
        OR sum(seconds) FILTER (NOT is_new) IS DISTINCT FROM sum(seconds) FILTER (is_new)"""


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each delivered request's status history with validity intervals (SCD Type 2)."""
    arrivals = read_table(spark, data_dir, "raw_arrivals")
    return maintenance.build_status_history(Warehouse.scratch(spark), arrivals)


STATUS_HISTORY_SQL = f"""
    WITH {ARRIVALS},
    flagged AS (
        SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS changes
        FROM keyed WINDOW w AS (PARTITION BY unique_key ORDER BY turn)),
    numbered AS (
        SELECT *, (count(*) FILTER (changes) OVER (PARTITION BY unique_key ORDER BY turn))::INT
            AS version
        FROM flagged),
    versions AS (
        SELECT unique_key, version, status, min(arrived_at) AS valid_from, count(*) AS deliveries
        FROM numbered GROUP BY ALL)
    SELECT unique_key, version, status, valid_from, lead(valid_from) OVER w AS valid_to,
        valid_to IS NULL AS is_current, deliveries,
        coalesce(lag(status) OVER w = 'Closed', false) AS reopened
    FROM versions WINDOW w AS (PARTITION BY unique_key ORDER BY version)"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and wait time percentiles of each status transition."""
    return changes.status_transitions(status_history(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""
    WITH moves AS (
        SELECT status AS from_status, floor(epoch(valid_to - valid_from)) AS seconds,
            lead(status) OVER (PARTITION BY unique_key ORDER BY version) AS to_status
        FROM ({STATUS_HISTORY_SQL}) QUALIFY NOT is_current)
    SELECT from_status, to_status, count(*) AS transitions,
        quantile_cont(seconds, 0.5) / 3600 AS p50_hours,
        quantile_cont(seconds, 0.9) / 3600 AS p90_hours
    FROM moves GROUP BY from_status, to_status"""


def field_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered requests whose first and last arrivals differ, per agency and field."""
    return changes.field_revisions(read_arrivals(spark, data_dir))


_FIELD_STATES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS field, first(agency ORDER BY turn) AS agency,
        first({name} ORDER BY turn)::VARCHAR AS old, last({name} ORDER BY turn)::VARCHAR AS new
        FROM keyed GROUP BY unique_key HAVING count(*) > 1"""
    for name in changes.REVISABLE_FIELDS
)

FIELD_REVISIONS_SQL = f"""
    WITH {ARRIVALS}
    SELECT agency, field, count(*) AS redelivered, count(new) FILTER (old IS NULL) AS filled,
        count(old) FILTER (new IS NULL) AS cleared, count(*) FILTER (old <> new) AS changed
    FROM ({_FIELD_STATES_SQL}) GROUP BY agency, field"""


def status_counts_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily point-in-time counts of delivered requests by status."""
    return changes.status_counts_as_known(read_arrivals(spark, data_dir))


STATUS_COUNTS_AS_KNOWN_SQL = f"""
    WITH {ARRIVALS},
    days AS (
        SELECT unnest(generate_series(
            min(arrived_at)::DATE, max(arrived_at)::DATE, INTERVAL 1 DAY))::DATE AS as_of_date
        FROM keyed),
    known AS (
        SELECT as_of_date, max(turn) AS turn FROM days JOIN keyed ON arrived_at::DATE <= as_of_date
        GROUP BY as_of_date, unique_key)
    SELECT as_of_date, status, count(*) AS requests
    FROM known JOIN keyed USING (turn) GROUP BY ALL"""


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new requests that arrive too late for the nightly load, per creation date."""
    history = read_requests(spark, data_dir)
    return changes.late_arrival_audit(read_arrivals(spark, data_dir), history)


_NEW_REQUESTS_CTES = f"""{HISTORY}, {ARRIVALS},
    firsts AS (
        FROM keyed ANTI JOIN history USING (unique_key) WHERE created_at IS NOT NULL
        QUALIFY turn = min(turn) OVER (PARTITION BY unique_key))"""

LATE_ARRIVAL_AUDIT_SQL = f"""
    WITH {_NEW_REQUESTS_CTES}
    SELECT created_date, count(*) AS new_requests,
        count(*) FILTER (arrived_at >= created_date + INTERVAL 27 HOUR) AS late_requests,
        late_requests / new_requests AS late_share,
        max(arrived_at::DATE - created_date)::INT AS max_delay_days
    FROM firsts GROUP BY created_date"""


def arrival_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast daily counts for the last four weeks, adjusting for requests yet to arrive."""
    return changes.arrival_nowcast(
        read_arrivals(spark, data_dir), read_requests(spark, data_dir)
    )


ARRIVAL_NOWCAST_SQL = f"""
    WITH {_NEW_REQUESTS_CTES},
    watched AS (
        SELECT created_date, arrived_at::DATE - created_date AS delay,
            (max(arrived_at) OVER ())::DATE - created_date AS age
        FROM firsts QUALIFY age >= 0 AND created_date >= (min(arrived_at) OVER ())::DATE),
    recent AS (SELECT created_date, age, count(*) AS n FROM watched WHERE age < 28 GROUP BY ALL),
    rated AS (
        SELECT created_date, n AS received_requests,
            (SELECT avg((delay <= recent.age)::INT) FROM watched WHERE age >= 28) AS usual_share
        FROM recent)
    SELECT *, received_requests / nullif(usual_share, 0) AS expected_requests FROM rated"""


def export_reconciliation(
    spark: SparkSession, data_dir: str, period: tuple[dt.date, dt.date] = EXPORT_PERIOD
) -> DataFrame:
    """Reconcile the bulk export against all received requests, and return the mismatches."""
    records = data_records(read_table(spark, data_dir, "export_lines"))
    export = parse_requests(export_to_raw(records))
    return changes.reconcile_export(
        export, parse_requests(read_received(spark, data_dir)), *period
    )


EXPORT_RECONCILIATION_SQL = f"""
    WITH {HISTORY}, {ARRIVALS}, {EXPORT},
    e AS (SELECT unique_key, max(closed_at) AS export_closed_at FROM export GROUP BY 1),
    s AS (
        SELECT unique_key, max(closed_at) AS stored_closed_at,
            bool_or(created_date BETWEEN '{EXPORT_PERIOD[0]}' AND '{EXPORT_PERIOD[1]}') AS expected
        FROM (FROM history UNION ALL BY NAME FROM arrivals) GROUP BY 1)
    SELECT unique_key,
        CASE WHEN s.unique_key IS NULL THEN 'only_export'
            WHEN e.unique_key IS NULL THEN if(expected, 'only_stored', NULL)
            WHEN export_closed_at IS DISTINCT FROM stored_closed_at THEN 'closing_differs'
        END AS finding,
        export_closed_at, stored_closed_at
    FROM e FULL JOIN s USING (unique_key) WHERE unique_key IS NOT NULL AND finding IS NOT NULL"""


def source_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the history, bulk export and service feed into one row per request."""
    table_names = ("raw_requests", "export_lines", "api_pages")
    sources = [read_table(spark, data_dir, name) for name in table_names]
    return maintenance.consolidate(Warehouse.scratch(spark), *sources)


SOURCE_CONSOLIDATION_SQL = f"""
    WITH {HISTORY}, {EXPORT}, {SERVICE},
    sources AS (
        SELECT *, 1 AS source FROM service
        UNION ALL BY NAME SELECT *, 2 AS source FROM export
        UNION ALL BY NAME SELECT *, 3 AS source FROM history)
    SELECT unique_key, min(created_at) AS created_at, max(closed_at) AS closed_at,
        first(complaint_type ORDER BY source, complaint_type) FILTER (complaint_type <> '')
            AS complaint_type,
        count(*) FILTER (source = 3) AS history_rows, count(*) FILTER (source = 2) AS export_rows,
        count(*) FILTER (source = 1) AS service_rows
    FROM sources WHERE unique_key IS NOT NULL GROUP BY unique_key"""


def raw_compaction_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after compacting appended arrivals into its monthly partitions."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(tables.RAW_REQUESTS, read_table(spark, data_dir, "raw_requests"))
    warehouse.append(tables.RAW_REQUESTS, read_table(spark, data_dir, "raw_arrivals"))
    maintenance.compact_raw(warehouse)
    compacted = warehouse.read_with_layout(tables.RAW_REQUESTS)
    return compacted.select("created_month", *tables.RAW_REQUESTS.columns)


RAW_COMPACTION_BY_MONTH_SQL = f"""
    WITH {HISTORY}, {ARRIVALS}
    SELECT month AS created_month, {RAW} FROM (FROM history UNION ALL BY NAME FROM arrivals)"""
