"""Ingestion, audit and replay jobs for the JSON service and the landing table."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_or, coalesce, col, expr, lit

from civitally import schemas
from civitally.functions.json_values import is_object
from civitally.operators.joins import broadcast_if_small
from civitally.operators.requests import where_parsed
from civitally.operators.series import distinct_days
from civitally.plans.run_log import log_rows
from civitally.sources.pages import (
    audit_fetches,
    get_invalid_pages,
    get_complete_fetch_pages,
    summarize_fetches,
    land_json_payloads,
    explode_page_records,
    compute_page_sizes,
    summarize_paged_fetches,
    parse_pages,
    find_truncated_fetches,
)
from civitally.sources.payloads import (
    flatten_api_records,
    flatten_landed_payloads,
    with_parsed_payload,
)
from civitally.sources.service import Service
from civitally.storage import tables
from civitally.storage.scratch import materialize
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LATE_SUFFIX = "-late"

FETCH_AUDIT = Table("ops", "fetch_audit")
INGEST_REPORT = Table("ops", "service_ingest_report")
LANDING_REPORT = Table("ops", "service_landing_report")
REJECTED_PAGES = Table(
    "ops", "rejected_pages", f"{schemas.SERVICE_PAGES}, reason string", by_load=True
)
UNUSABLE_PAYLOADS = Table("ops", "unusable_payloads", schemas.PAYLOAD_TEXTS)
REPLAYED_REQUESTS = Table(
    "raw",
    "replayed_requests",
    f"file_name string, row_number_in_file bigint, {schemas.RAW_REQUESTS}",
)


def _format_days(days: Collection[dt.date]) -> str:
    return ", ".join(map(str, days)) or "none"


def ingest_days(
    warehouse: Warehouse, service: Service, days: Collection[dt.date]
) -> DataFrame:
    """Fetch ``days`` and append their records to the raw table without deduplicating by key.

    Failed or incomplete fetches write no records. A ledger prevents ingesting a fetch twice.
    Returns the number of inserted rows and failed fetches per fetched day.
    """
    pages = materialize(parse_pages(service.pages(days)))
    fetch_summary = (
        summarize_paged_fetches(pages)
        if service.is_paged
        else summarize_fetches(compute_page_sizes(pages))
    )
    return ingest_pages(warehouse, pages, fetch_summary)


def ingest_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    fetch_summary: DataFrame,
    late_apart: bool = False,
) -> DataFrame:
    """Ingest parsed pages using their fetch summary, as described in ``ingest_days``.

    With ``late_apart``, records created before the fetched day are written as a separate load
    whose id ends in ``LATE_SUFFIX``.
    """
    ledger = warehouse.read(tables.INGESTED_FETCHES)
    fetch_summary = broadcast_if_small(
        fetch_summary.join(ledger, "fetch_id", "left_anti")
    )
    accepted_pages = get_complete_fetch_pages(pages, fetch_summary)

    load_id = warehouse.next_load_id(tables.INGESTED_FETCHES)
    rows = flatten_api_records(explode_page_records(accepted_pages))
    if late_apart:
        is_late = coalesce(tables.RAW_REQUESTS.day < col("request_date"), lit(False))
        late_rows = where_parsed(rows, is_late)
        rows = where_parsed(rows, ~is_late)
        warehouse.append(tables.RAW_REQUESTS, late_rows, load_id + LATE_SUFFIX)
    warehouse.append(tables.RAW_REQUESTS, rows, load_id, by_month=True)
    fetch_row_counts = accepted_pages.groupBy("fetch_id", "request_date").agg(
        F.sum(array_size("records")).alias("rows_added")
    )
    ingested = warehouse.append(tables.INGESTED_FETCHES, fetch_row_counts, load_id)

    report = warehouse.replace(
        INGEST_REPORT,
        fetch_summary.select("request_date", "is_complete")
        .unionByName(ingested, allowMissingColumns=True)
        .groupBy("request_date")
        .agg(
            expr("coalesce(sum(rows_added), 0) AS rows_inserted"),
            expr("count_if(NOT is_complete) AS failed_fetches"),
        ),
    )
    return log_rows(report, "%s: %d rows inserted, %d fetches failed")


def unfetched_days(warehouse: Warehouse, days: Collection[dt.date]) -> set[dt.date]:
    """Return the ``days`` for which no complete fetch has been ingested."""
    return set(days) - set(
        distinct_days(warehouse.read(tables.INGESTED_FETCHES), "request_date")
    )


def land_days(
    warehouse: Warehouse,
    service: Service,
    days: Collection[dt.date],
    load_id: str | None = None,
) -> DataFrame:
    """Append the records of every valid page to the landing table, unmodified.

    Invalid pages are quarantined. Returns the number of landed rows and rejected pages per day.
    A retry with the same ``load_id`` overwrites the previous attempt.
    """
    pages = materialize(parse_pages(service.pages(days)))
    payloads = land_json_payloads(pages)
    landed = warehouse.append(tables.RAW_PAYLOADS, payloads, load_id, by_month=True)
    rejected = warehouse.append(REJECTED_PAGES, get_invalid_pages(pages), load_id)
    report = warehouse.replace(
        LANDING_REPORT,
        pages.selectExpr("request_date", "0 AS landed", "0 AS rejected")
        .union(landed.selectExpr("load_date", "1", "0"))
        .union(rejected.selectExpr("request_date", "0", "1"))
        .groupBy("request_date")
        .agg(
            F.sum("landed").alias("rows_landed"),
            F.sum("rejected").alias("rejected_pages"),
        ),
    )
    if truncated_days := distinct_days(find_truncated_fetches(pages), "request_date"):
        log.warning(
            "Fetches ended on a full page, and may lack records: %s",
            _format_days(truncated_days),
        )
    return log_rows(report, "%s: %d rows landed, %d pages rejected")


def audit_service(warehouse: Warehouse, pages: DataFrame) -> list[dt.date]:
    """Write the fetch audit table, and return the days without a complete fetch."""
    audit = warehouse.replace(FETCH_AUDIT, audit_fetches(pages))
    daily_coverage = audit.groupBy("request_date").agg(
        bool_or("is_complete").alias("is_covered")
    )
    missing_days = distinct_days(
        daily_coverage.filter("NOT is_covered"), "request_date"
    )
    log.info("Days without a complete fetch: %s", _format_days(missing_days))
    return missing_days


def replay_landing(warehouse: Warehouse, landed: DataFrame | None = None) -> DataFrame:
    """Flatten landed payloads to the raw schema plus lineage columns; store and return the result.

    Payloads that are not JSON objects are quarantined.
    """
    landed = warehouse.read(tables.RAW_PAYLOADS) if landed is None else landed
    parsed = with_parsed_payload(
        landed.withColumn("as_landed", expr("string(raw_payload)"))
    )
    is_valid = is_object(col("raw_payload"))
    invalid_payloads = parsed.filter(~is_valid).withColumn(
        "raw_payload", col("as_landed")
    )
    warehouse.replace(UNUSABLE_PAYLOADS, invalid_payloads)
    return warehouse.replace(
        REPLAYED_REQUESTS, flatten_landed_payloads(parsed.filter(is_valid))
    )
