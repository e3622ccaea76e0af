"""Deduplication, upsert, audit and compaction jobs that follow the insert-only nightly loads."""

from __future__ import annotations

import datetime as dt
import functools
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators import changes, quality
from civitally.operators.joins import hint_hash_join, lookup_by_keys
from civitally.operators.linkage import link_keyless_rows
from civitally.operators.requests import parse_requests
from civitally.operators.series import distinct_days
from civitally.plans.deliveries import DELIVERY_VERDICTS
from civitally.plans.nightly import mark_stale, refresh_stale
from civitally.plans.run_log import log_rows
from civitally.plans.service_loads import LATE_SUFFIX
from civitally.sources.csv_export import data_records, export_to_raw, read_export
from civitally.sources.pages import explode_page_records, parse_pages
from civitally.sources.payloads import flatten_api_records
from civitally.storage import tables
from civitally.storage.scratch import materialize
from civitally.storage.tables import Table
from civitally.storage.warehouse import BASE_LOAD, Warehouse

log = logging.getLogger(__name__)

UNIQUE_REQUESTS = Table("typed", "unique_requests")
KEYLESS_REQUESTS = Table("ops", "keyless_requests", tables.RAW_REQUESTS.schema)
RECOVERED_ROWS = Table("typed", "recovered_rows")
UNLINKED_ROWS = Table("ops", "unlinked_rows")
LAST_MERGE = Table("ops", "last_merge")
STATUS_HISTORY = Table("typed", "status_history")
MART_AUDIT = Table("ops", "mart_audit")
RESTATED_GROUPS = Table("ops", "restated_groups")
EXPORT_FINDINGS = Table("ops", "export_findings")
CONSOLIDATED_REQUESTS = Table("typed", "consolidated_requests")
CONSOLIDATION_REPORT = Table("ops", "consolidation_report")


class MergeCounts(NamedTuple):
    """Counts of requests inserted, requests updated and arrivals quarantined by a merge."""

    inserted: int
    updated: int
    set_aside: int


class _MergePlan(NamedTuple):
    """The changes a merge will apply, computed before any table is modified."""

    winners: DataFrame
    replaced: DataFrame
    keyless: DataFrame
    days: list[dt.date]


def deduplicate_history(
    warehouse: Warehouse, raw: DataFrame | None = None
) -> DataFrame:
    """Store and return one typed row per request, quarantining rows without a key."""
    requests = parse_requests(
        warehouse.read(tables.RAW_REQUESTS) if raw is None else raw
    )
    warehouse.replace(KEYLESS_REQUESTS, requests.filter("unique_key IS NULL"))
    return warehouse.replace(UNIQUE_REQUESTS, changes.deduplicate_requests(requests))


def recover_keyless_rows(warehouse: Warehouse, received: DataFrame) -> DataFrame:
    """Run record linkage on the ``received`` raw rows without a valid key and return all results.

    Rows with a single best match are stored with the recovered key alongside the original key
    text. Unmatched and ambiguous rows are quarantined.
    """
    linkage_cols = ["agreements", "best_keys", "outcome", "recovered_key"]
    linked = link_keyless_rows(parse_requests(received))
    linked = materialize(linked.select(*received.columns, "created_at", *linkage_cols))
    recovered = warehouse.replace(
        RECOVERED_ROWS, linked.filter("recovered_key IS NOT NULL")
    )
    unlinked = warehouse.replace(UNLINKED_ROWS, linked.filter("recovered_key IS NULL"))
    log_rows(linked.groupBy("outcome").count(), "%s: %d rows")
    return recovered.union(unlinked)


def build_status_history(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Store and return the status history of every request in ``arrivals``."""
    return warehouse.replace(
        STATUS_HISTORY, changes.status_history(parse_requests(arrivals))
    )


def upsert_requests(warehouse: Warehouse, arrivals: DataFrame) -> MergeCounts:
    """Upsert the latest arrival for each key into the typed table.

    ``ops.last_merge`` records the applied arrival and merge action for each key. Affected days are
    marked stale so that the next nightly run or restatement refreshes them.
    """
    return _apply_merge(warehouse, _plan_merge(warehouse, arrivals))


def restate_marts(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Merge arrivals, restate the marts and return the groups whose metrics changed.

    Only days where request rows are added or removed are read and overwritten.
    """
    plan = _plan_merge(warehouse, arrivals)
    before = warehouse.read_days(tables.REQUESTS, plan.days)
    updated_keys = hint_hash_join(
        materialize(plan.replaced.select("unique_key").distinct())
    )
    unchanged = before.join(updated_keys, "unique_key", "left_anti")
    after = unchanged.unionByName(plan.winners.select(*before.columns))
    changed_groups = warehouse.replace(
        RESTATED_GROUPS, changes.metric_changes(before, after)
    )
    _apply_merge(warehouse, plan)
    refresh_stale(warehouse)
    return changed_groups


def audit_marts(warehouse: Warehouse) -> DataFrame:
    """Store and return the days on which the marts have drifted from the typed table.

    The days are marked stale, so the next nightly run or ``refresh_stale`` repairs them.
    """
    inputs = map(
        warehouse.read, (tables.REQUESTS, tables.DAILY_METRICS, tables.DAILY_TOTALS)
    )
    drift = warehouse.replace(MART_AUDIT, quality.mart_drift(*inputs))
    stale_days = distinct_days(drift, "metric_date")
    mark_stale(warehouse, stale_days)
    log.info("The marts are out of date on %d days", len(stale_days))
    return drift


def _plan_merge(warehouse: Warehouse, arrivals: DataFrame) -> _MergePlan:
    incoming = parse_requests(arrivals)
    upserts = materialize(
        changes.last_per_key(
            incoming.select(*changes.ARRIVAL_ORDER, *tables.REQUESTS.columns)
        )
    )
    lookup_cols = ["unique_key", "created_date", *tables.REQUESTS.layout]
    existing = warehouse.read_with_layout(tables.REQUESTS).select(*lookup_cols)
    matched = materialize(lookup_by_keys(existing, upserts).distinct())
    days = distinct_days(
        matched.unionByName(upserts, allowMissingColumns=True), "created_date"
    )
    return _MergePlan(upserts, matched, incoming.filter("unique_key IS NULL"), days)


def _apply_merge(warehouse: Warehouse, plan: _MergePlan) -> MergeCounts:
    keyless = materialize(plan.keyless.select(*tables.KEYLESS_ARRIVALS.columns))
    quarantined = warehouse.read(tables.KEYLESS_ARRIVALS)
    warehouse.append(
        tables.KEYLESS_ARRIVALS, keyless.join(quarantined, "arrival_id", "left_anti")
    )

    updates = plan.replaced.selectExpr(
        "unique_key", "'updated' AS merge_action"
    ).distinct()
    actions = warehouse.replace(
        LAST_MERGE,
        plan.winners.select("unique_key", "arrival_id")
        .join(updates, "unique_key", "left")
        .fillna("inserted"),
    )
    mark_stale(warehouse, plan.days)
    # New keys have no rows to delete, so only updated keys are matched against existing rows.
    warehouse.merge(
        tables.REQUESTS, plan.winners, ["unique_key"], updates, plan.replaced
    )

    by_action = dict(actions.groupBy("merge_action").count().collect())
    counts = MergeCounts(
        by_action.get("inserted", 0), by_action.get("updated", 0), keyless.count()
    )
    log.info("Inserted %d requests, updated %d and set %d arrivals aside", *counts)
    return counts


def reconcile_with_export(
    warehouse: Warehouse, folder: str, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Reconcile the raw table with an export for a date range; store and return the mismatches."""
    export_requests = parse_requests(read_export(warehouse.spark, folder))
    ingested_requests = parse_requests(warehouse.read(tables.RAW_REQUESTS))
    mismatches = changes.reconcile_export(
        export_requests, ingested_requests, first_day, last_day
    )
    report = warehouse.replace(EXPORT_FINDINGS, mismatches)
    log_rows(report.groupBy("finding").count(), "%s: %d requests")
    return report


def consolidate(
    warehouse: Warehouse,
    history: DataFrame,
    export_records: DataFrame,
    pages: DataFrame,
) -> DataFrame:
    """Store and return one row per request across the raw history, an export and service pages.

    ``ops.consolidation_report`` counts skipped records and pages by source and reason.
    """
    export = data_records(export_records)
    pages = materialize(parse_pages(pages))
    raw_sources = {
        "history": history,
        "export": export_to_raw(export),
        "service": flatten_api_records(explode_page_records(pages)),
    }
    columns = ["unique_key", "created_at", "closed_at", "complaint_type"]
    sources = {
        name: parse_requests(raw).select(*columns) for name, raw in raw_sources.items()
    }
    # Materialize these sources to avoid reparsing CSV and JSON; rereading history keys is cheap.
    sources.update({name: materialize(sources[name]) for name in ("export", "service")})
    count_specs = [
        (export, "export", "corrupt_record", 1),
        (sources["export"], "export", "corrupt_record", -1),
        (pages, "service", "bad_page", "int(records IS NULL)"),
        *[
            (df, name, "no_key", "int(unique_key IS NULL)")
            for name, df in sources.items()
        ],
    ]
    skip_counts = [
        df.selectExpr(
            f"'{source}' AS source", f"'{reason}' AS reason", f"{count_expr} AS skipped"
        )
        for df, source, reason, count_expr in count_specs
    ]
    report = functools.reduce(DataFrame.union, skip_counts).groupBy("source", "reason")
    report = warehouse.replace(
        CONSOLIDATION_REPORT, report.agg(F.sum("skipped").alias("skipped"))
    )
    log_rows(report, "Skipped in the %s as %s: %d")
    return warehouse.replace(
        CONSOLIDATED_REQUESTS, changes.consolidate_sources(sources)
    )


def compact_raw(warehouse: Warehouse) -> int:
    """Compact the raw table's appends into one partition per creation month.

    Skips an ingest that was interrupted before writing its control table entry, since a rerun
    overwrites it. Returns the number of rows rewritten.
    """
    pending_load_id = warehouse.next_load_id(tables.INGESTED_FETCHES)
    excluded_loads = {BASE_LOAD, pending_load_id, pending_load_id + LATE_SUFFIX}
    load_ids = set(warehouse.loads(tables.RAW_REQUESTS)) - excluded_loads
    row_count = warehouse.compact(tables.RAW_REQUESTS, load_ids)
    log.info(
        "Folded %d appends into the raw table, rewriting %d rows",
        len(load_ids),
        row_count,
    )
    return row_count


def compact_requests(warehouse: Warehouse) -> int:
    """Compact the typed table's appends into one partition per creation month.

    Skips interrupted loads and the latest streaming micro-batch, since a rerun may overwrite them.
    Returns the number of rows rewritten.
    """
    all_loads = warehouse.loads(tables.REQUESTS)
    stream_loads = [
        load for load in all_loads if load.startswith(f"{tables.REQUESTS_STREAM}-")
    ]
    control_tables = tables.LOADED_DAYS, DELIVERY_VERDICTS
    pending_loads = {*map(warehouse.next_load_id, control_tables), *stream_loads[-1:]}
    load_ids = set(all_loads) - {BASE_LOAD, *pending_loads}
    row_count = warehouse.compact(tables.REQUESTS, load_ids)
    log.info(
        "Folded %d appends into the typed table, rewriting %d rows",
        len(load_ids),
        row_count,
    )
    return row_count
