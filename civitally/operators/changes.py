"""Deduplication and change tracking for requests that are delivered more than once.

Deduplication always uses aggregation, so hot keys are reduced map-side in each task
before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from civitally.functions.text import CLOSED_STATUS, blank_to_null
from civitally.functions.times import (
    HOUR_SECONDS,
    epoch_seconds,
    midnight,
    seconds_between,
)
from civitally.operators.joins import anti_join_new_keys
from civitally.operators.marts import METRIC_KEYS, with_metric_keys
from civitally.operators.ordered import exact_quantiles
from civitally.operators.requests import filter_keyed, response_seconds, where_parsed
from civitally.operators.series import date_span, fill_calendar
from civitally.storage.scratch import materialize

ARRIVAL_ORDER = ("arrived_at", "arrival_id")

REVISABLE_FIELDS = (
    "created_at",
    "closed_at",
    "agency",
    "complaint_type",
    "status",
    "borough",
)

_STATE_STRING_COLUMNS = ("status", "agency", "complaint_type", "borough")

# Each day's requests are loaded at this hour on the following day.
NIGHTLY_LOAD_HOUR = 3


def nightly_load_time(day: Column) -> Column:
    """Return the nightly load start time for ``day``. Rows arriving at or after it are late."""
    return midnight(date_add(day, 1)) + expr(f"INTERVAL {NIGHTLY_LOAD_HOUR} HOURS")


def first_per_key(df: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Return the first row for each key, dropping rows without a key."""
    return _select_row_per_key(df, min_by(struct(*df.columns), struct(*order_by)))


def last_per_key(df: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Return the last row for each key, dropping rows without a key."""
    return _select_row_per_key(df, max_by(struct(*df.columns), struct(*order_by)))


def _select_row_per_key(df: DataFrame, row_agg: Column) -> DataFrame:
    return (
        filter_keyed(df)
        .groupBy("unique_key")
        .agg(row_agg.alias("winner"))
        .select("winner.*")
    )


def deduplicate_by_latest_state(requests: DataFrame) -> DataFrame:
    """Keep the row with the latest state for each key, adding the key's row count as ``copies``.

    Rows are ranked by ``closed_at`` and ``created_at`` descending, then by status, agency,
    complaint type, borough and any remaining columns ascending. Nulls sort last in
    every column.
    """
    time_cols = ["closed_at", "created_at"]
    value_cols = requests.drop("unique_key").columns
    sort_keys = []
    for name in dict.fromkeys([*time_cols, *_STATE_STRING_COLUMNS, *value_cols]):
        value = col(name)
        sort_keys += [
            value.isNull(),
            -epoch_seconds(value) if name in time_cols else value,
        ]
    latest_state = min_by(struct(*value_cols), struct(*sort_keys))
    return (
        filter_keyed(requests)
        .groupBy("unique_key")
        .agg(latest_state.alias("winner"), count("*").alias("copies"))
        .select("unique_key", "winner.*", "copies")
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return each key's latest state (timestamps, status, agency, type, borough) and ``copies``."""
    states = requests.select(
        "unique_key", "created_at", "closed_at", *_STATE_STRING_COLUMNS
    )
    return deduplicate_by_latest_state(states)


def _status_runs(arrivals: DataFrame) -> DataFrame:
    """Number each key's runs of identical status as ``version``; a run may span several rows.

    Deliveries are range-partitioned evenly to spread hot keys across tasks. Runs are detected
    within each partition, then renumbered for keys that span partitions.
    """
    arrival_window = Window.partitionBy("unique_key", "slice").orderBy(*ARRIVAL_ORDER)
    state = struct("status")
    runs = materialize(
        filter_keyed(arrivals)
        .select("unique_key", *ARRIVAL_ORDER, "status")
        .repartitionByRange("unique_key", *ARRIVAL_ORDER)
        .withColumn("slice", spark_partition_id())
        .withColumn(
            "starts", (~state.eqNullSafe(lag(state).over(arrival_window))).cast("int")
        )
        .withColumn("run", F.sum("starts").over(arrival_window))
        .groupBy("unique_key", "slice", "run", "status")
        .agg(F.min("arrived_at").alias("valid_from"), count("*").alias("deliveries"))
    )
    cross_partition_window = Window.partitionBy("unique_key").orderBy("slice")
    continues_run = (
        col("opens_with")
        .eqNullSafe(lag("ends_with").over(cross_partition_window))
        .cast("int")
    )
    offsets = (
        runs.groupBy("unique_key", "slice")
        .agg(
            min_by(state, "run").alias("opens_with"),
            max_by(state, "run").alias("ends_with"),
            F.max("run").alias("runs"),
        )
        .withColumn("new_runs", col("runs") - continues_run)
        .withColumn(
            "runs_before", F.sum("new_runs").over(cross_partition_window) - col("runs")
        )
        .filter("runs_before <> 0")
        .select("unique_key", "slice", "runs_before")
    )
    # Only a partition's first key can start in an earlier one, so this broadcasts at most one row each.
    return runs.join(broadcast(offsets), ["unique_key", "slice"], "left").withColumn(
        "version", expr("int(run + coalesce(runs_before, 0))")
    )


def status_history(arrivals: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per request, with version numbers and validity periods."""
    # Explode each run to its own version and both adjacent versions, to avoid running lag and
    # lead over a key's entire history.
    exploded_runs = _status_runs(arrivals).withColumn(
        "step", expr("explode(array(-1, 0, 1))")
    )
    return (
        exploded_runs.groupBy("unique_key", expr("version + step AS version"))
        .agg(
            expr("max(status) FILTER (WHERE step = 0) AS status"),
            expr("min(valid_from) FILTER (WHERE step = 0) AS valid_from"),
            expr("min(valid_from) FILTER (WHERE step = -1) AS valid_to"),
            expr("count_if(step = -1) = 0 AS is_current"),
            expr("sum(deliveries) FILTER (WHERE step = 0) AS deliveries"),
            expr(f"count_if(step = 1 AND status = '{CLOSED_STATUS}') > 0 AS reopened"),
        )
        .filter("deliveries IS NOT NULL")
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Compute status transition counts and duration percentiles from ``status_history`` output."""
    next_versions = history.selectExpr(
        "unique_key", "version - 1 AS version", "status AS to_status"
    )
    transitions = history.join(next_versions, ["unique_key", "version"]).select(
        col("status").alias("from_status"),
        "to_status",
        seconds_between(col("valid_from"), col("valid_to")).alias("seconds"),
    )
    keys = ["from_status", "to_status"]
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9}
    return exact_quantiles(transitions, keys, "seconds", quantiles).selectExpr(
        *keys,
        "group_rows AS transitions",
        *[f"{name} / {HOUR_SECONDS} AS {name}" for name in quantiles],
    )


def field_revisions(
    arrivals: DataFrame, fields: Sequence[str] = REVISABLE_FIELDS
) -> DataFrame:
    """Count values filled, cleared or changed between first and last delivery, per agency and field.

    The nightly load keeps only a request's first delivery, so it misses these revisions.
    """
    state = struct(*dict.fromkeys(["agency", *fields]))
    sort_key = struct(*ARRIVAL_ORDER)

    def classify_revision(field: str) -> Column:
        old = col(f"first.{field}")
        new = col(f"last.{field}")
        return struct(
            lit(field).alias("field"),
            (old.isNull() & new.isNotNull()).alias("filled"),
            (old.isNotNull() & new.isNull()).alias("cleared"),
            (old != new).alias("changed"),
        )

    return (
        filter_keyed(arrivals)
        .groupBy("unique_key")
        .agg(
            min_by(state, sort_key).alias("first"),
            max_by(state, sort_key).alias("last"),
            count("*").alias("deliveries"),
        )
        .filter("deliveries > 1")
        .select("first.agency", inline(array(*map(classify_revision, fields))))
        .groupBy("agency", "field")
        .agg(
            count("*").alias("redelivered"),
            *[count_if(name).alias(name) for name in ("filled", "cleared", "changed")],
        )
    )


def status_counts_as_known(arrivals: DataFrame) -> DataFrame:
    """Return daily point-in-time request counts by status, using only data delivered by each day."""
    state = struct("status")
    end_of_day_states = (
        filter_keyed(arrivals)
        .groupBy("unique_key", expr("date(arrived_at) AS day"))
        .agg(max_by(state, struct(*ARRIVAL_ORDER)).alias("entered"))
        .withColumn(
            "quit", expr("lag(entered) OVER (PARTITION BY unique_key ORDER BY day)")
        )
    )
    daily_deltas = materialize(
        end_of_day_states.selectExpr(
            "day", "stack(2, entered, 1, quit, -1) AS (state, change)"
        )
        .filter("state IS NOT NULL")
        .groupBy("state.status", "day")
        .agg(F.sum("change").alias("change"))
    )
    return (
        fill_calendar(daily_deltas, ["status"], date_span(daily_deltas), ["change"])
        .selectExpr(
            "day AS as_of_date",
            "status",
            "sum(change) OVER (PARTITION BY status ORDER BY day) AS requests",
        )
        .filter("requests > 0")
    )


def new_requests(arrivals: DataFrame, history: DataFrame) -> DataFrame:
    """Return the first arrival with a ``created_date`` for each request not in ``history``."""
    dated_arrivals = where_parsed(arrivals, "created_date IS NOT NULL")
    first_seen = first_per_key(
        dated_arrivals.select("unique_key", *ARRIVAL_ORDER, "created_date")
    )
    return anti_join_new_keys(materialize(first_seen), history)


def late_arrival_audit(arrivals: DataFrame, history: DataFrame) -> DataFrame:
    """Count the new requests per creation date that arrived too late for its nightly load."""
    late_count = count_if(col("arrived_at") >= nightly_load_time(col("created_date")))
    return (
        new_requests(arrivals, history)
        .groupBy("created_date")
        .agg(
            count("*").alias("new_requests"),
            late_count.alias("late_requests"),
            (late_count / count("*")).alias("late_share"),
            expr("max(datediff(date(arrived_at), created_date)) AS max_delay_days"),
        )
    )


def arrival_nowcast(
    arrivals: DataFrame, history: DataFrame, maturity_days: int = 28
) -> DataFrame:
    """Estimate final request counts for recent creation dates, adjusting for late arrivals.

    Dates at least ``maturity_days`` old give the typical fraction of requests received at each
    age. Without this correction, incomplete recent counts bias forecasts downwards.
    """
    counts = materialize(
        new_requests(arrivals, history)
        .groupBy("created_date", expr("date(arrived_at) AS day"))
        .agg(count("*").alias("requests"))
    )
    span = date_span(counts)
    observed_counts = counts.filter(
        col("created_date").between(span.first, span.last)
    ).withColumns(
        {
            "delay": datediff("day", "created_date"),
            "age": datediff(span.last, "created_date"),
        }
    )
    share_exprs = [
        f"sum(if(delay <= {age}, requests, 0)) / sum(requests)"
        for age in range(maturity_days)
    ]
    mature_counts = observed_counts.filter(col("age") >= maturity_days)
    share_by_age = mature_counts.selectExpr(f"array({', '.join(share_exprs)})").scalar()
    return (
        observed_counts.filter(col("age") < maturity_days)
        .groupBy("created_date", "age")
        .agg(F.sum("requests").alias("received_requests"))
        .withColumn("usual_share", share_by_age[col("age")])
        .withColumn("expected_requests", try_divide("received_requests", "usual_share"))
        .drop("age")
    )


def metric_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the mart groups whose counts or total response time differ between two snapshots."""
    columns = [*METRIC_KEYS, "is_closed", response_seconds().alias("seconds")]
    old = with_metric_keys(before).select(*columns, lit(False).alias("is_new"))
    new = with_metric_keys(after).select(*columns, lit(True).alias("is_new"))
    return (
        old.unionByName(new)
        .groupBy(*METRIC_KEYS)
        .agg(
            expr("count_if(NOT is_new) AS old_requests"),
            expr("count_if(is_new) AS new_requests"),
            expr("count_if(is_closed AND NOT is_new) AS old_closed"),
            expr("count_if(is_closed AND is_new) AS new_closed"),
            expr(
                f"avg(if(is_new, seconds, null)) / {HOUR_SECONDS} AS new_avg_response_hours"
            ),
            expr("sum(if(is_new, seconds, -seconds)) AS added_seconds"),
        )
        .filter(
            "old_requests <> new_requests OR old_closed <> new_closed OR added_seconds <> 0"
        )
        .drop("added_seconds")
    )


def _union_sources(
    sources: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Union the keyed rows of all sources, tagging each row with its ``source``."""
    tagged_dfs = [
        filter_keyed(df).select("unique_key", *columns, lit(name).alias("source"))
        for name, df in sources.items()
    ]
    return functools.reduce(DataFrame.unionByName, tagged_dfs)


def reconcile_export(
    export: DataFrame, stored: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Return keys that are export-only, stored-only in the date range, or differ on ``closed_at``."""
    finding_sql = """CASE
        WHEN NOT is_stored THEN 'only_export'
        WHEN NOT is_exported THEN if(in_period, 'only_stored', null)
        WHEN export_closed_at IS DISTINCT FROM stored_closed_at THEN 'closing_differs'
    END"""
    return (
        _union_sources(
            {"export": export, "stored": stored}, ["created_date", "closed_at"]
        )
        .groupBy("unique_key")
        .agg(
            expr("any(source = 'export') AS is_exported"),
            expr("any(source = 'stored') AS is_stored"),
            bool_or(col("created_date").between(start_date, end_date)).alias(
                "in_period"
            ),
            expr("max(closed_at) FILTER (WHERE source = 'export') AS export_closed_at"),
            expr("max(closed_at) FILTER (WHERE source = 'stored') AS stored_closed_at"),
        )
        .selectExpr(
            "unique_key",
            f"{finding_sql} AS finding",
            "export_closed_at",
            "stored_closed_at",
        )
        .filter("finding IS NOT NULL")
    )


def consolidate_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge overlapping sources into one row per key, with a ``<source>_rows`` count per source.

    Keeps the earliest ``created_at`` and latest ``closed_at``. The complaint type comes from the
    last source in ``sources`` that has one, so list them from lowest to highest priority.
    """
    source = col("source")
    complaint_type = blank_to_null(col("complaint_type"))
    types_by_priority = [
        F.min(when(source == name, complaint_type)) for name in reversed(list(sources))
    ]
    return (
        _union_sources(sources, ["created_at", "closed_at", "complaint_type"])
        .groupBy("unique_key")
        .agg(
            F.min("created_at").alias("created_at"),
            F.max("closed_at").alias("closed_at"),
            coalesce(*types_by_priority).alias("complaint_type"),
            *[count_if(source == name).alias(f"{name}_rows") for name in sources],
        )
    )
