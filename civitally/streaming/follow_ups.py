"""Streaming jobs that track open requests until they are closed or become overdue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, struct

from civitally.functions.times import (
    HOUR_SECONDS,
    hours_between,
    time_slot,
    timestamp_ntz_literal,
)
from civitally.operators.changes import ARRIVAL_ORDER
from civitally.operators.joins import lookup_by_keys
from civitally.operators.requests import filter_keyed
from civitally.storage.scratch import materialize
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse
from civitally.streaming.runner import FileStreamSource, append_new_keys, first_arrival

CLOSURE_PAIRS = Table(
    "marts",
    "closure_pairs",
    "unique_key bigint, agency string, opening_arrival_id bigint, closing_arrival_id bigint, "
    "shown_open_hours double, closed_at timestamp_ntz",
    by_load=True,
)
OVERDUE_ALERTS = Table(
    "marts",
    "overdue_alerts",
    "arrival_id bigint, unique_key bigint, agency string, status string, due_at timestamp_ntz",
    by_load=True,
)
# One row per key, batch and time slot: first arrival time, first closed arrival time, latest record.
DELIVERY_LOG = Table(
    "ops",
    "delivery_log",
    "unique_key bigint, first_at timestamp_ntz, first_closed_at timestamp_ntz, "
    "arrived_at timestamp_ntz, arrival_id bigint, agency string, status string",
    by_load=True,
)


def stream_closure_pairs(
    warehouse: Warehouse, inbox: FileStreamSource, within_hours: int = 720
) -> None:
    """Pair each request that first arrived open with its first closed arrival.

    Unmatched open requests are held in streaming state, so they survive a restart. Each later
    arrival of a matched key re-emits its pair, so pairs are deduplicated against the target table.
    """
    is_closed = col("is_closed")
    open_hours = hours_between(col("opening.arrived_at"), col("closing.arrived_at"))
    pairs = (
        filter_keyed(inbox.arrivals(warehouse.spark))
        .groupBy("unique_key")
        .agg(
            first_arrival([*ARRIVAL_ORDER, "agency", "is_closed"]).alias("opening"),
            first_arrival([*ARRIVAL_ORDER, "closed_at"], is_closed).alias("closing"),
        )
        .filter("closing IS NOT NULL AND NOT opening.is_closed")
        .select(
            "unique_key",
            "opening.agency",
            col("opening.arrival_id").alias("opening_arrival_id"),
            col("closing.arrival_id").alias("closing_arrival_id"),
            open_hours.alias("shown_open_hours"),
            "closing.closed_at",
        )
        .filter(col("shown_open_hours") <= within_hours)
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        append_new_keys(warehouse, CLOSURE_PAIRS, batch, load_id)

    inbox.process(pairs, warehouse, "closure_pairs", process_batch, [CLOSURE_PAIRS])


def _get_previous_max_arrival_time(
    warehouse: Warehouse, load_id: str
) -> dt.datetime | None:
    """Return the max arrival time before this batch, read from the most recent earlier load."""
    previous_loads = [load for load in warehouse.loads(DELIVERY_LOG) if load < load_id]
    if not previous_loads:
        return None
    return (
        warehouse.read_load(DELIVERY_LOG, previous_loads[-1])
        .agg(F.max("arrived_at"))
        .first()[0]
    )


def stream_overdue_alerts(
    warehouse: Warehouse, inbox: FileStreamSource, patience_hours: int = 168
) -> None:
    """Emit an alert when a request that was never closed has no arrival for ``patience_hours``.

    The watermark is the latest arrival time seen, not wall-clock time. A batch emits an alert when
    it advances the watermark past the due time, so each alert is emitted once and never retracted.
    """
    timeout = expr(f"INTERVAL {patience_hours} HOURS")
    arrival_record = struct(*ARRIVAL_ORDER, "agency", "status")
    key_window = Window.partitionBy("unique_key").orderBy(*ARRIVAL_ORDER)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        # Within a time slot as long as the timeout, only a key's latest row can become overdue.
        slot = time_slot(col("arrived_at"), patience_hours * HOUR_SECONDS)
        summaries = batch.groupBy("unique_key", slot).agg(
            F.min("arrived_at").alias("first_at"),
            expr("min(arrived_at) FILTER (WHERE is_closed) AS first_closed_at"),
            F.max(arrival_record).alias("last"),
        )
        previous_watermark = _get_previous_max_arrival_time(warehouse, load_id)
        appended = warehouse.append(
            DELIVERY_LOG, summaries.select("*", "last.*"), load_id
        )
        watermark = appended.agg(F.max("arrived_at")).scalar()

        log = pending = warehouse.read(DELIVERY_LOG)
        if previous_watermark is not None:
            pending = log.filter(
                col("arrived_at") >= timestamp_ntz_literal(previous_watermark) - timeout
            )
        timed_out = materialize(
            pending.withColumn("due_at", col("arrived_at") + timeout)
            .withColumn("next_at", lead("first_at").over(key_window))
            .filter(col("due_at") < coalesce("next_at", watermark))
        )
        closures = (
            lookup_by_keys(log.filter("first_closed_at IS NOT NULL"), timed_out)
            .groupBy("unique_key")
            .agg(F.min("first_closed_at").alias("closed_since"))
        )
        alerts = timed_out.join(closures, "unique_key", "left").filter(
            "closed_since IS NULL OR closed_since > due_at"
        )
        warehouse.append(OVERDUE_ALERTS, alerts, load_id)

    arrivals = filter_keyed(inbox.arrivals(warehouse.spark)).select(
        "unique_key", *ARRIVAL_ORDER, "agency", "status", "is_closed"
    )
    inbox.process(
        arrivals, warehouse, "overdue", process_batch, [DELIVERY_LOG, OVERDUE_ALERTS]
    )
