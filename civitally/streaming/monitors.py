"""Streaming jobs that monitor the feed for volume, data quality and request bursts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
    window,
)

from civitally.functions.times import DAY_SECONDS, month_start, seconds_between
from civitally.operators.addresses import aggregate_time_slots
from civitally.operators.changes import ARRIVAL_ORDER
from civitally.operators.joins import broadcast_if_small, find_existing_keys
from civitally.operators.requests import (
    filter_dated,
    filter_in_days,
    with_address,
    with_clean_borough,
)
from civitally.operators.series import distinct_days
from civitally.storage.scratch import materialize
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse
from civitally.streaming.runner import FileStreamSource, RunningCounts

SLIDING_DEMAND = Table(
    "marts",
    "sliding_demand",
    "window_start timestamp_ntz, window_end timestamp_ntz, borough string, requests_count bigint",
    dated_by="window_start",
)
FEED_HEALTH = Table(
    "marts",
    "feed_health",
    "arrival_date date, agency string, arrived_rows bigint, bad_key bigint, bad_created bigint, "
    "updates_to_history bigint, unknown_type bigint",
    dated_by="arrival_date",
)
HISTORY_KEYS = Table("ops", "feed_history_keys", "unique_key bigint")
HISTORY_TYPES = Table(
    "ops", "feed_history_types", "complaint_type string", by_load=True
)

_BURST_SCHEMA = (
    "address string, burst_start timestamp_ntz, burst_end timestamp_ntz, requests_count bigint, "
    "first_key bigint"
)
ADDRESS_SLOTS = Table(
    "ops",
    "address_slots",
    _BURST_SCHEMA,
    dated_by="burst_end",
    month_column="end_month",
    by_load=True,
)
BURST_CHANGES = Table(
    "ops", "burst_changes", f"{_BURST_SCHEMA}, is_new boolean", by_load=True
)
ADDRESS_BURSTS = Table(
    "marts",
    "address_bursts",
    _BURST_SCHEMA,
    dated_by="burst_end",
    month_column="end_month",
)


def stream_sliding_demand(
    warehouse: Warehouse,
    inbox: FileStreamSource,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> None:
    """Count distinct requests per borough over sliding windows of creation time."""
    counts = RunningCounts(SLIDING_DEMAND, ["window_start", "window_end", "borough"])

    def process_batch(requests: DataFrame, load_id: str) -> None:
        window_counts = (
            with_clean_borough(requests)
            .groupBy(window("created_at", length, slide), "borough")
            .agg(count("*").alias("requests_count"))
            .selectExpr("window.start AS window_start", "window.end AS window_end", "*")
        )
        counts.add(warehouse, window_counts, load_id)

    dated_arrivals = filter_dated(inbox.arrivals(warehouse.spark))
    requests = dated_arrivals.select(
        "unique_key", *ARRIVAL_ORDER, "created_at", "borough"
    )
    inbox.process_first_arrivals(
        requests, warehouse, "sliding_demand", process_batch, [counts.log]
    )


def stream_feed_health(
    warehouse: Warehouse, inbox: FileStreamSource, history: DataFrame
) -> None:
    """Count daily arrivals per agency, along with malformed rows, updates and unknown types.

    ``history`` holds the typed requests that arrivals are compared against. The first run stores
    its complaint types and sorted keys, so each batch can skip files outside its own key range.
    """
    counts = RunningCounts(FEED_HEALTH, ["arrival_date", "agency"])
    metrics = {
        "arrived_rows": "true",
        "bad_key": "unique_key IS NULL",
        "bad_created": "is_undated",
        "updates_to_history": "is_known_key",
        "unknown_type": "complaint_type IS NOT NULL AND is_known_type IS NULL",
    }

    if not warehouse.loads(HISTORY_TYPES):
        keys = history.select("unique_key").distinct().orderBy("unique_key")
        warehouse.replace(HISTORY_KEYS, keys)
        warehouse.append(HISTORY_TYPES, history.select("complaint_type").distinct())
    known_types = warehouse.read(HISTORY_TYPES).withColumn("is_known_type", lit(True))

    def process_batch(batch: DataFrame, load_id: str) -> None:
        existing_keys = find_existing_keys(
            batch, warehouse.read(HISTORY_KEYS), is_stored=True
        )
        flagged = (
            batch.groupBy(*batch.columns)
            .agg(count("*").alias("copies"))
            .join(
                existing_keys.withColumn("is_known_key", lit(True)),
                "unique_key",
                "left",
            )
            .join(known_types, "complaint_type", "left")
        )
        sums = [
            expr(f"sum(if({predicate}, copies, 0)) AS {name}")
            for name, predicate in metrics.items()
        ]
        counts.add(warehouse, flagged.groupBy(*counts.keys).agg(*sums), load_id)

    arrivals = inbox.arrivals(warehouse.spark).selectExpr(
        "date(arrived_at) AS arrival_date",
        "agency",
        "unique_key",
        "complaint_type",
        "created_at IS NULL AS is_undated",
    )
    inbox.process(arrivals, warehouse, "feed_health", process_batch, [counts.log])


def stream_address_bursts(
    warehouse: Warehouse, inbox: FileStreamSource, pause_minutes: int = 120
) -> None:
    """Sessionize requests by address into bursts of two or more, split at gaps of ``pause_minutes``.

    Each batch logs its requests as per-time-slot aggregates and merges them with adjacent bursts
    and single requests, so a late request can extend or bridge existing bursts. Month partitions
    that end before the batch's earliest request are pruned. Changes are persisted before they are
    applied, so a replayed batch does not double-count its requests.
    """
    max_gap = 60 * pause_minutes - 1

    def process_batch(requests: DataFrame, load_id: str) -> None:
        if not warehouse.has_load(BURST_CHANGES, load_id):
            first_key = F.min("unique_key").alias("first_key")
            slots = aggregate_time_slots(requests, ["address"], max_gap, first_key)
            slots = slots.withColumnsRenamed(
                {"first_at": "burst_start", "last_at": "burst_end"}
            )
            new_slots = warehouse.append(ADDRESS_SLOTS, slots, load_id)
            warehouse.append(
                BURST_CHANGES,
                _compute_burst_changes(warehouse, new_slots, load_id, max_gap),
                load_id,
            )
        changes = warehouse.read_load(BURST_CHANGES, load_id)
        months = changes.select(
            month_start("burst_end").alias(ADDRESS_BURSTS.month_column)
        )
        merge_keys = ["address", "burst_start"]
        warehouse.merge(
            ADDRESS_BURSTS,
            changes.filter("is_new"),
            merge_keys,
            changes,
            replaced=months,
        )

    arrivals = filter_dated(with_address(inbox.arrivals(warehouse.spark)))
    requests = arrivals.select("unique_key", *ARRIVAL_ORDER, "address", "created_at")
    append_tables = [ADDRESS_SLOTS, BURST_CHANGES]
    inbox.process_first_arrivals(
        requests, warehouse, "bursts", process_batch, append_tables
    )


def _compute_burst_changes(
    warehouse: Warehouse, new_slots: DataFrame, load_id: str, max_gap: int
) -> DataFrame:
    """Return the bursts produced by ``new_slots`` and the existing bursts they replace."""
    # A slot spans at most one gap, so the ends of adjacent slots are at most two gaps apart.
    margin_days = math.ceil(2 * (max_gap + 1) / DAY_SECONDS)
    end_days = distinct_days(new_slots.select(ADDRESS_SLOTS.day.alias("day")), "day")
    ordinals = {
        day.toordinal() + offset
        for day in end_days
        for offset in range(-margin_days, margin_days + 1)
    }
    days = [
        dt.date.fromordinal(day)
        for day in ordinals
        if 1 <= day <= dt.date.max.toordinal()
    ]
    first_month = min(days, default=dt.date.max).replace(day=1)
    bounds = F.min("burst_start").alias("low"), F.max("burst_end").alias("high")
    time_ranges = broadcast_if_small(new_slots.groupBy("address").agg(*bounds))

    def filter_within_gap(df: DataFrame) -> DataFrame:
        gap_before = seconds_between(col("burst_end"), col("low"))
        gap_after = seconds_between(col("high"), col("burst_start"))
        within_gap = df.join(time_ranges, "address").filter(
            greatest(gap_before, gap_after) <= max_gap
        )
        return within_gap.select(ADDRESS_BURSTS.columns)

    existing_bursts = warehouse.read_with_layout(ADDRESS_BURSTS).filter(
        col("end_month") >= first_month
    )
    existing_bursts = materialize(filter_within_gap(existing_bursts))
    earlier_slots = warehouse.read_months(ADDRESS_SLOTS, days).filter(
        col("load_id") != load_id
    )
    earlier_slots = filter_within_gap(
        filter_in_days(earlier_slots, ADDRESS_SLOTS.day, days)
    )
    intervals = (
        existing_bursts.withColumn("kind", lit("burst"))
        .union(earlier_slots.withColumn("kind", lit("earlier")))
        .union(new_slots.withColumn("kind", lit("new")))
    )
    # Bursts sort first on ties, so earlier slots already counted in a burst can be filtered out.
    address_window = Window.partitionBy("address").orderBy("burst_start", "kind")
    preceding_window = address_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_burst_end = F.max(when(col("kind") == "burst", col("burst_end"))).over(
        preceding_window
    )
    gap = seconds_between(F.max("burst_end").over(preceding_window), col("burst_start"))
    bursts = (
        intervals.withColumns({"until": previous_burst_end, "breaks": gap > max_gap})
        .withColumn("chain", count_if("breaks").over(address_window))
        .filter("kind <> 'earlier' OR until IS NULL OR burst_start > until")
        .groupBy("address", "chain")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("requests_count").alias("requests_count"),
            F.min("first_key").alias("first_key"),
        )
        .filter("requests_count > 1")
        .drop("chain")
    )
    return (
        bursts.withColumn("is_new", lit(True))
        .union(existing_bursts.withColumn("is_new", lit(False)))
        .groupBy(ADDRESS_BURSTS.columns)
        .agg(bool_and("is_new").alias("is_new"), count("*").alias("versions"))
        .filter("versions = 1")
    )
