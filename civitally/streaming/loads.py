"""Streaming jobs that incrementally load the request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, max_by, struct

from civitally import schemas
from civitally.functions.times import month_start
from civitally.operators.changes import ARRIVAL_ORDER, first_per_key
from civitally.operators.requests import closed_by_status, filter_keyed, parse_requests
from civitally.operators.series import distinct_days
from civitally.plans.nightly import refresh_days
from civitally.plans.service_loads import REJECTED_PAGES
from civitally.sources.pages import get_invalid_pages, explode_page_records, parse_pages
from civitally.sources.payloads import flatten_api_records
from civitally.storage import tables
from civitally.storage.scratch import materialize
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse
from civitally.streaming.runner import FileStreamSource, append_new_keys

_RECORD_ORDER = ("fetch_id", "page_offset", "position")

SERVICE_REQUESTS = Table(
    "typed",
    "service_requests",
    "unique_key bigint, fetch_id bigint, created_at timestamp_ntz, closed_at timestamp_ntz, "
    "agency string, complaint_type string, status string, borough string",
    by_load=True,
)
KEYLESS_RECORDS = Table(
    "ops",
    "keyless_records",
    f"fetch_id bigint, page_offset bigint, position int, {schemas.RAW_REQUESTS}",
    by_load=True,
)
CURRENT_REQUESTS = Table(
    "typed",
    "current_requests",
    "unique_key bigint, arrival_id bigint, created_at timestamp_ntz, closed_at timestamp_ntz, "
    "status string, agency string, complaint_type string, borough string, "
    "first_arrived_at timestamp_ntz, deliveries bigint",
    dated_by="first_arrived_at",
    month_column="first_arrival_month",
)


def stream_marts(warehouse: Warehouse, inbox: FileStreamSource) -> None:
    """Update the typed table and both marts as raw files arrive, including late-arriving rows.

    Only the first arrival of each key is appended. Keys are deduplicated against the typed table,
    which also covers backfills and nightly loads. A replayed batch overwrites its own load and
    refreshes its days again, so a failure between the two steps leaves no mart stale.
    """

    def process_batch(batch: DataFrame, load_id: str) -> None:
        warehouse.append(
            tables.KEYLESS_ARRIVALS, batch.filter("unique_key IS NULL"), load_id
        )
        first_arrivals = first_per_key(
            batch.select(*ARRIVAL_ORDER, *tables.REQUESTS.columns)
        )
        appended = append_new_keys(warehouse, tables.REQUESTS, first_arrivals, load_id)
        refresh_days(warehouse, distinct_days(appended, "created_date"))

    arrivals = inbox.arrivals(warehouse.spark)
    append_tables = [tables.KEYLESS_ARRIVALS, tables.REQUESTS]
    inbox.process(
        arrivals, warehouse, tables.REQUESTS_STREAM, process_batch, append_tables
    )


def stream_service_pages(warehouse: Warehouse, inbox: FileStreamSource) -> None:
    """Append each request once as pages arrive; quarantine invalid pages and null-key records."""

    def process_batch(pages: DataFrame, load_id: str) -> None:
        warehouse.append(REJECTED_PAGES, get_invalid_pages(pages), load_id)
        records = materialize(
            parse_requests(flatten_api_records(explode_page_records(pages)))
        )
        warehouse.append(KEYLESS_RECORDS, records.filter("unique_key IS NULL"), load_id)
        required_columns = dict.fromkeys([*_RECORD_ORDER, *SERVICE_REQUESTS.columns])
        first_records = first_per_key(records.select(*required_columns), _RECORD_ORDER)
        append_new_keys(warehouse, SERVICE_REQUESTS, first_records, load_id)

    raw_pages = inbox.stream(warehouse.spark, schemas.SERVICE_PAGES)
    append_tables = [REJECTED_PAGES, KEYLESS_RECORDS, SERVICE_REQUESTS]
    inbox.process(
        parse_pages(raw_pages), warehouse, "pages", process_batch, append_tables
    )


def stream_current_state(warehouse: Warehouse, inbox: FileStreamSource) -> None:
    """Upsert each request's current state; a redelivered stale record cannot reopen a request."""
    state = struct(
        "arrival_id",
        "created_at",
        "closed_at",
        "status",
        "agency",
        "complaint_type",
        "borough",
    )
    precedence = struct(closed_by_status().alias("is_closed"), *ARRIVAL_ORDER)
    states = (
        filter_keyed(inbox.arrivals(warehouse.spark))
        .groupBy("unique_key")
        .agg(
            max_by(state, precedence).alias("state"),
            F.min("arrived_at").alias("first_arrived_at"),
            count("*").alias("deliveries"),
            collect_set(month_start("arrived_at")).alias("months"),
        )
        .select("unique_key", "state.*", "first_arrived_at", "deliveries", "months")
    )

    def process_batch(updates: DataFrame, _: str) -> None:
        # A key's partition is always one of its arrival months, even if files arrive out of order.
        months = updates.select(explode("months").alias(CURRENT_REQUESTS.month_column))
        warehouse.merge(CURRENT_REQUESTS, updates, ["unique_key"], replaced=months)

    inbox.process(states, warehouse, "current_state", process_batch)
