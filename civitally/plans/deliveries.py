"""Data quality jobs that validate deliveries before publishing, or roll them back afterwards.

A *delivery* is the batch of rows that arrived on one date.
"""

from __future__ import annotations

import datetime as dt
import logging
import statistics
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, lit, nvl, when

from civitally import schemas
from civitally.operators.changes import ARRIVAL_ORDER, first_per_key, last_per_key
from civitally.operators.joins import anti_join_new_keys, hint_hash_join, lookup_by_keys
from civitally.operators.requests import (
    ClosedRule,
    filter_dated,
    filter_in_days,
    filter_keyed,
    exclude_days,
    parse_requests,
)
from civitally.operators.series import distinct_days
from civitally.plans.nightly import mark_stale, refresh_stale
from civitally.plans.run_log import log_rows
from civitally.storage import tables
from civitally.storage.scratch import materialize, create_small_dataframe
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DELIVERY_VERDICTS = Table(
    "ops",
    "delivery_verdicts",
    "arrival_date date, arrived_rows bigint, unreadable_rows bigint, repeated_rows bigint, "
    "usual_rows double, verdict string, appended_rows bigint, table_rows bigint",
    by_load=True,
)
HELD_DELIVERIES = Table(
    "ops", "held_deliveries", f"{schemas.RAW_ARRIVALS}, verdict string", by_load=True
)
WITHDRAWN_ARRIVALS = Table(
    "ops", "withdrawn_arrivals", schemas.RAW_ARRIVALS, by_load=True
)
WITHDRAWN_KEYS = Table(
    "ops",
    "withdrawn_keys",
    "unique_key bigint, outcome string, arrival_id bigint",
    by_load=True,
)

PUBLISHED = "published"

_ARRIVAL_DAY = "date(arrived_at)"


class DeliveryThresholds(NamedTuple):
    """Data quality thresholds that a delivery must meet to be published.

    At most one row in ``unreadable_in`` may lack a key or a date, and at most one in
    ``repeated_in`` may be a duplicate. The row count must be within a factor of ``volume_factor``
    of the median of the previous ``usual_of`` deliveries.
    """

    unreadable_in: int = 20
    repeated_in: int = 4
    volume_factor: float = 3
    usual_of: int = 7

    def judge(
        self, stats: Row, prior_counts: Sequence[int]
    ) -> tuple[float | None, str]:
        """Return the baseline row count (None with too few prior deliveries) and the verdict."""
        row_count = stats.arrived_rows
        window = prior_counts[-self.usual_of :]
        baseline = (
            float(statistics.median(window)) if len(window) == self.usual_of else None
        )
        if stats.unreadable_rows * self.unreadable_in > row_count:
            return baseline, "unreadable"
        if stats.repeated_rows * self.repeated_in > row_count:
            return baseline, "repeated"
        if baseline and max(row_count, baseline) > self.volume_factor * min(
            row_count, baseline
        ):
            return baseline, "volume"
        return baseline, PUBLISHED


def compute_delivery_stats(arrivals: DataFrame) -> DataFrame:
    """Count total, unreadable and duplicate rows per ``arrival_date``."""
    grouped = arrivals.groupBy(
        expr(_ARRIVAL_DAY).alias("arrival_date"), *schemas.RAW_COLUMNS
    )
    return (
        parse_requests(grouped.count())
        .groupBy("arrival_date")
        .agg(
            expr("sum(count) AS arrived_rows"),
            expr(
                "sum(if(unique_key IS NULL OR created_at IS NULL, count, 0)) unreadable_rows"
            ),
            expr("sum(count - 1) AS repeated_rows"),
        )
    )


def publish_deliveries(
    warehouse: Warehouse,
    arrivals: DataFrame,
    gate: DeliveryThresholds = DeliveryThresholds(),
) -> DataFrame:
    """Publish or quarantine each delivery that has no verdict yet, and return all stored verdicts.

    Publishing appends the first dated row for each new key to the typed table and refreshes the
    marts. A delivery that fails validation is quarantined in full. The result is the same as
    processing the deliveries sequentially. The job is safe to interrupt and rerun at any point.
    """
    counts = {
        row[0]: row.arrived_rows for row in warehouse.read(DELIVERY_VERDICTS).collect()
    }
    pending = exclude_days(arrivals, expr(_ARRIVAL_DAY), counts)
    if delivery_stats := sorted(compute_delivery_stats(pending).collect()):
        results = []
        for stats in delivery_stats:
            prior_counts = [
                n for day, n in sorted(counts.items()) if day < stats.arrival_date
            ]
            results.append((*stats, *gate.judge(stats, prior_counts)))
            counts[stats.arrival_date] = stats.arrived_rows
        _apply_verdicts(warehouse, pending, results)
    refresh_stale(warehouse)
    return warehouse.read(DELIVERY_VERDICTS)


def _apply_verdicts(
    warehouse: Warehouse, arrivals: DataFrame, results: list[tuple]
) -> None:
    """Publish or quarantine the deliveries, then record their validation results.

    Each tuple in ``results`` starts with the arrival date and ends with the verdict.
    """
    spark = warehouse.spark
    load_id = warehouse.next_load_id(DELIVERY_VERDICTS)
    # One row per date, so this is small enough to broadcast.
    verdicts = create_small_dataframe(
        spark, [(r[0], r[-1]) for r in results], "day date, verdict string"
    )
    labeled = arrivals.withColumn("day", expr(_ARRIVAL_DAY)).join(
        broadcast(verdicts), "day"
    )
    warehouse.append(
        HELD_DELIVERIES, labeled.filter(col("verdict") != PUBLISHED), load_id
    )

    accepted = parse_requests(
        labeled.filter(col("verdict") == PUBLISHED), ClosedRule.STATUS
    )
    candidates = filter_dated(accepted).select(
        "day", *ARRIVAL_ORDER, *tables.REQUESTS.columns
    )
    existing = warehouse.read_other_loads(tables.REQUESTS, load_id)
    deduplicated = materialize(first_per_key(candidates))
    inserts = materialize(anti_join_new_keys(deduplicated, existing, is_stored=True))
    total_rows = existing.count()
    inserts_by_day = dict(inserts.groupBy("day").count().collect())
    mark_stale(warehouse, distinct_days(inserts, "created_date"))
    warehouse.append(tables.REQUESTS, inserts, load_id)

    audit_rows = []
    for result in results:
        total_rows += (insert_count := inserts_by_day.get(result[0], 0))
        audit_rows.append((*result, insert_count, total_rows))
        log.info(
            "Delivery of %s: %s, %d requests added", result[0], result[-1], insert_count
        )
    audit_log = create_small_dataframe(spark, audit_rows, DELIVERY_VERDICTS.schema)
    warehouse.append(DELIVERY_VERDICTS, audit_log, load_id)


def withdraw_delivery(
    warehouse: Warehouse,
    arrivals: DataFrame,
    day: dt.date,
    history: DataFrame | None = None,
) -> DataFrame:
    """Roll back a merged delivery from the typed table and the marts, as if it had never arrived.

    ``arrivals`` contains all merged arrivals, and ``history`` the raw rows they were merged into
    (the raw table by default). Returns each of the delivery's keys with its ``outcome``:
    ``superseded`` if a later delivery remains current, ``removed`` if the key has no other record,
    and ``restored`` otherwise. ``arrival_id`` identifies the current arrival, if any. Only the
    files and days containing these keys are rewritten. The job is idempotent.
    """
    load_id = day.isoformat()
    arrival_day = expr(_ARRIVAL_DAY)
    other_withdrawn_days = {
        dt.date.fromisoformat(load) for load in warehouse.loads(WITHDRAWN_ARRIVALS)
    } - {day}
    withdrawn = filter_in_days(arrivals, arrival_day, [day])
    withdrawn = parse_requests(warehouse.append(WITHDRAWN_ARRIVALS, withdrawn, load_id))
    keys = materialize(filter_keyed(withdrawn).select("unique_key").distinct())
    merged_arrivals = materialize(
        parse_requests(exclude_days(arrivals, arrival_day, other_withdrawn_days))
        .join(hint_hash_join(keys), "unique_key", "left_semi")
        .select(*ARRIVAL_ORDER, *tables.REQUESTS.columns)
    )
    latest_arrivals = materialize(
        last_per_key(merged_arrivals.filter(arrival_day != day))
    )
    history = warehouse.read(tables.RAW_REQUESTS) if history is None else history
    unmatched_keys = materialize(keys.join(latest_arrivals, "unique_key", "left_anti"))
    rows_to_restore = materialize(
        parse_requests(history)
        .join(hint_hash_join(unmatched_keys), "unique_key", "left_semi")
        .select(tables.REQUESTS.columns)
        .union(
            latest_arrivals.filter(arrival_day < day).select(tables.REQUESTS.columns)
        )
    )

    restored = rows_to_restore.selectExpr(
        "unique_key", "'restored' AS outcome"
    ).distinct()
    outcome = when(arrival_day > day, "superseded").otherwise(
        nvl("outcome", lit("removed"))
    )
    outcomes = keys.join(latest_arrivals, "unique_key", "left").join(
        restored, "unique_key", "left"
    )
    report = warehouse.append(
        WITHDRAWN_KEYS, outcomes.withColumn("outcome", outcome), load_id
    )

    changed = report.filter("outcome <> 'superseded'")
    lookup_cols = ["unique_key", "created_date", *tables.REQUESTS.layout]
    existing = warehouse.read_with_layout(tables.REQUESTS).select(lookup_cols)
    old_rows = materialize(lookup_by_keys(existing, changed))
    affected_rows = old_rows.unionByName(rows_to_restore, allowMissingColumns=True)
    mark_stale(warehouse, distinct_days(affected_rows, "created_date"))
    warehouse.merge(
        tables.REQUESTS, rows_to_restore, ["unique_key"], changed, replaced=old_rows
    )
    refresh_stale(warehouse)
    log_rows(report.groupBy("outcome").count(), f"Withdrawal of {day}: %s %d keys")
    return report
