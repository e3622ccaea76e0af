"""Daily incremental load: append a day's new requests, then recompute that day in the marts."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from civitally.operators import marts
from civitally.operators.changes import deduplicate_by_latest_state, nightly_load_time
from civitally.operators.joins import anti_join_new_keys, broadcast_if_small
from civitally.operators.requests import (
    ClosedRule,
    filter_created_on,
    filter_in_days,
    filter_keyed,
    parse_requests,
    type_requests,
    where_parsed,
)
from civitally.operators.series import distinct_days
from civitally.storage import tables
from civitally.storage.scratch import materialize, create_small_dataframe
from civitally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def yesterday() -> dt.date:
    """Return yesterday's date, the default target of a nightly run."""
    return dt.date.today() - dt.timedelta(days=1)


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [
        start + dt.timedelta(days=offset) for offset in range((end - start).days + 1)
    ]


def load_day(
    warehouse: Warehouse,
    day: dt.date | None = None,
    raw: DataFrame | None = None,
    strict: bool = False,
) -> int:
    """Append raw rows created on ``day`` whose key is not in the typed table; return the count.

    By default, duplicates within the day are all appended. Null keys never match, so every rerun
    appends those rows again; ``catch_up`` uses a ledger to avoid loading a day twice. A ``strict``
    load deduplicates by key and quarantines null-key rows, which makes it idempotent.
    """
    day = day or yesterday()
    batch = materialize(
        _parse_created_on(warehouse, [day], raw).select(*tables.REQUESTS.columns)
    )
    new_rows = anti_join_new_keys(
        batch, warehouse.read(tables.REQUESTS), is_stored=True
    )
    if strict:
        warehouse.replace_days(
            tables.KEYLESS_DAILY_ROWS, batch.filter("unique_key IS NULL"), [day]
        )
        new_rows = deduplicate_by_latest_state(new_rows)
    added_count = warehouse.append(tables.REQUESTS, new_rows).count()
    log.info("Loaded %d requests for %s", added_count, day)
    return added_count


def refresh_day(warehouse: Warehouse, day: dt.date | None = None) -> None:
    """Recompute one day in both marts. A day without requests is removed from them."""
    refresh_days(warehouse, [day or yesterday()])


def refresh_days(warehouse: Warehouse, days: Collection[dt.date]) -> None:
    """Recompute ``days`` in both marts from the typed table, leaving other days unchanged."""
    if not days:
        return
    metrics = materialize(
        marts.daily_metrics(warehouse.read_days(tables.REQUESTS, days))
    )
    warehouse.replace_days(tables.DAILY_METRICS, metrics, days)
    warehouse.replace_days(
        tables.DAILY_TOTALS, marts.totals_from_metrics(metrics), days
    )
    for day in sorted(days):
        log.info("Refreshed the marts for %s", day)


def daily_etl(
    warehouse: Warehouse,
    day: dt.date | None = None,
    raw: DataFrame | None = None,
    strict: bool = False,
) -> int:
    """Load one day and refresh it in the marts; return the number of requests added."""
    day = day or yesterday()
    added_count = load_day(warehouse, day, raw, strict)
    refresh_day(warehouse, day)
    return added_count


def catch_up(
    warehouse: Warehouse,
    first_day: dt.date,
    last_day: dt.date,
    raw: DataFrame | None = None,
) -> dict[dt.date, int]:
    """Run the pending nightly loads from ``first_day`` to ``last_day``, inclusive."""
    return run_nightly_loads(warehouse, days_between(first_day, last_day), raw)


def run_nightly_loads(
    warehouse: Warehouse,
    days: Collection[dt.date],
    raw: DataFrame | None = None,
    incomplete: Collection[dt.date] = (),
) -> dict[dt.date, int]:
    """Load and refresh the ``days`` that are not yet final; return the rows added per day.

    Equivalent to one run per day in date order, but scans the existing keys only once. If ``raw``
    has arrival timestamps, each day includes only rows that arrived before its load time. Days in
    ``incomplete`` stay pending, so a later run picks up rows received since. The job is safe to
    restart after an interruption at any point.
    """
    ledger = warehouse.read(tables.LOADED_DAYS).groupBy("day").agg(bool_or("is_final"))
    is_final_by_day = dict(ledger.collect())
    added_by_day = {day: 0 for day in sorted(days) if not is_final_by_day.get(day)}
    if added_by_day:
        load_id = warehouse.next_load_id(tables.LOADED_DAYS)
        batch = materialize(
            _filter_on_time(_parse_created_on(warehouse, added_by_day, raw))
        )
        history = warehouse.read_other_loads(tables.REQUESTS, load_id)
        new_rows = _select_new_rows(
            batch, history, begun=added_by_day.keys() & is_final_by_day.keys()
        )

        mark_stale(warehouse, added_by_day)
        appended = warehouse.append(tables.REQUESTS, new_rows, load_id)
        added_by_day.update(appended.groupBy("created_date").count().collect())
        entries = [
            (day, count, day not in incomplete) for day, count in added_by_day.items()
        ]
        _append_entries(warehouse, tables.LOADED_DAYS, entries, load_id)
        for day, count in added_by_day.items():
            log.info("Loaded %d requests for %s", count, day)
    refresh_stale(warehouse)
    return added_by_day


def sweep(warehouse: Warehouse, raw: DataFrame | None = None) -> int:
    """Append raw requests missing from the typed table, refresh their days, and return the count.

    Nightly runs miss requests that arrive after their day's load. This loads them without a
    backfill, regardless of date, deduplicated to the latest state per key. Only keys are compared,
    so as long as few are missing, full rows are shuffled only for the missing requests.
    """
    raw = warehouse.read(tables.RAW_REQUESTS) if raw is None else raw
    received = type_requests(raw, ClosedRule.STATUS)
    existing_keys = warehouse.read(tables.REQUESTS).select("unique_key").distinct()
    received_keys = filter_keyed(received).select("unique_key").distinct()
    missing_keys = broadcast_if_small(
        received_keys.join(existing_keys, "unique_key", "left_anti")
    )
    missing_rows = materialize(
        deduplicate_by_latest_state(
            received.join(missing_keys, "unique_key", "left_semi")
        )
    )

    mark_stale(warehouse, distinct_days(missing_rows, "created_date"))
    added_count = warehouse.append(tables.REQUESTS, missing_rows).count()
    log.info("Swept up %d requests that the nightly loads missed", added_count)
    refresh_stale(warehouse)
    return added_count


def mark_stale(warehouse: Warehouse, days: Collection[dt.date]) -> None:
    """Mark days as stale before their requests change, so a crash cannot lose the mart refresh."""
    if days:
        _append_entries(warehouse, tables.STALE_DAYS, [(day,) for day in days])


def refresh_stale(warehouse: Warehouse) -> list[dt.date]:
    """Refresh the days marked as stale, and return them."""
    days = distinct_days(warehouse.read(tables.STALE_DAYS), "day")
    if days:
        refresh_days(warehouse, days)
        warehouse.drop(tables.STALE_DAYS)
    return days


def _append_entries(
    warehouse: Warehouse,
    ledger: tables.Table,
    entries: list[tuple],
    load_id: str | None = None,
) -> None:
    warehouse.append(
        ledger, create_small_dataframe(warehouse.spark, entries, ledger.schema), load_id
    )


def _parse_created_on(
    warehouse: Warehouse, days: Collection[dt.date], raw: DataFrame | None
) -> DataFrame:
    """Parse the raw rows created on ``days`` with the daily load's status-based closed rule."""
    raw = warehouse.read_months(tables.RAW_REQUESTS, days) if raw is None else raw
    return parse_requests(filter_created_on(raw, days), ClosedRule.STATUS)


def _filter_on_time(requests: DataFrame) -> DataFrame:
    """Drop rows that arrived at or after their day's load time, and select the typed columns."""
    if "arrived_at" in requests.columns:
        is_late = col("arrived_at") >= nightly_load_time(col("created_date"))
        requests = where_parsed(requests, ~coalesce(is_late, lit(False)))
    return requests.select(*tables.REQUESTS.columns)


def _select_new_rows(
    batch: DataFrame, existing: DataFrame, begun: Collection[dt.date]
) -> DataFrame:
    """Return the rows that sequential daily loads would append: each new key's earliest-day rows.

    Null-key rows are always included, unless already stored for a partially loaded (``begun``) day.
    """
    keyed = batch.filter("unique_key IS NOT NULL")
    keyless = batch.filter("unique_key IS NULL")
    if begun:
        existing_keyless = filter_in_days(
            existing.filter("unique_key IS NULL"), col("created_date"), begun
        )
        keyless = keyless.exceptAll(existing_keyless)
    earliest_dates = keyed.groupBy("unique_key").agg(
        F.min("created_date").alias("created_date")
    )
    new_keys = anti_join_new_keys(earliest_dates, existing, is_stored=True)
    return keyed.join(
        new_keys, ["unique_key", "created_date"], "left_semi"
    ).unionByName(keyless)
