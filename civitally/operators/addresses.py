"""Analysis of recurring complaints at the same address.

Requests can be heavily skewed towards a single address. To avoid sorting or collecting an
address's raw rows, they are pre-aggregated by day, time slot or set of complaint types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    lag,
    row_number,
    when,
)

from civitally.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    epoch_seconds,
    month_start,
    seconds_between,
    time_slot,
)
from civitally.operators.joins import broadcast_if_small
from civitally.operators.requests import filter_dated, with_address, with_clean_borough
from civitally.storage.scratch import materialize


def chronic_addresses(requests: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` addresses per borough by number of distinct days with a request."""
    rank_window = Window.partitionBy("borough").orderBy(
        desc("active_days"), desc("requests_count"), "address"
    )
    address_stats = (
        with_clean_borough(filter_dated(with_address(requests)))
        .groupBy("borough", "address")
        .agg(
            count_distinct("created_date").alias("active_days"),
            F.count("*").alias("requests_count"),
            count_distinct("complaint_type").alias("complaint_types"),
            F.min("created_date").alias("first_date"),
            F.max("created_date").alias("last_date"),
        )
    )
    # Spark applies the rank limit in each task before the shuffle, avoiding a full sort per borough.
    return address_stats.select(
        "borough",
        row_number().over(rank_window).alias("address_rank"),
        *address_stats.columns[1:],
    ).filter(col("address_rank") <= count)


def aggregate_time_slots(
    requests: DataFrame, keys: Sequence[str], max_gap_seconds: int, *measures: Column
) -> DataFrame:
    """Compute ``first_at``, ``last_at``, ``requests_count`` and ``measures`` per key and time slot.

    Slots are sized so that requests in the same slot are at most ``max_gap_seconds`` apart.
    """
    slot = time_slot(col("created_at"), max_gap_seconds + 1)
    return requests.groupBy(*keys, slot.alias("slot")).agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count("*").alias("requests_count"),
        *measures,
    )


def sessionize_slots(
    slots: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> GroupedData:
    """Group slot aggregates into sessions (``chain``), splitting on gaps over ``max_gap_seconds``.

    The window has one row per slot, so the time range bounds its size even for hot keys.
    """
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    gap = seconds_between(lag("last_at").over(slot_window), col("first_at"))
    return (
        slots.withColumn("breaks", gap > max_gap_seconds)
        .withColumn("chain", count_if("breaks").over(slot_window))
        .groupBy(*keys, "chain")
    )


def address_episodes(requests: DataFrame, max_gap_hours: int = 72) -> DataFrame:
    """Sessionize complaints by address and type into episodes with no gap over ``max_gap_hours``."""
    keys = ["address", "complaint_type"]
    max_gap_seconds = max_gap_hours * HOUR_SECONDS
    open_count = expr("count_if(closed_at IS NULL) AS open_count")
    slots = aggregate_time_slots(
        filter_dated(with_address(requests)), keys, max_gap_seconds, open_count
    )
    return (
        sessionize_slots(slots, keys, max_gap_seconds)
        .agg(
            F.min("first_at").alias("episode_start"),
            F.max("last_at").alias("episode_end"),
            F.sum("requests_count").alias("requests_count"),
            F.sum("open_count").alias("open_count"),
        )
        .drop("chain")
    )


def _filter_address_complaints(requests: DataFrame) -> DataFrame:
    return filter_dated(with_address(requests.filter("complaint_type IS NOT NULL")))


def complaint_cooccurrence(requests: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of complaint types.

    A basket is the set of distinct types at one address in one month. Types with support below
    ``min_baskets`` are pruned first, and identical baskets are exploded only once, with a weight.
    The cost per basket therefore depends on its number of types, not on request volume.
    """
    basket_keys = ["address", "month"]
    basket_items = materialize(
        _filter_address_complaints(requests)
        .select("address", month_start("created_date").alias("month"), "complaint_type")
        .distinct()
    )
    total_baskets = (
        basket_items.select(*basket_keys)
        .distinct()
        .agg(F.count("*").cast("double"))
        .scalar()
    )
    support = broadcast_if_small(
        basket_items.groupBy("complaint_type")
        .agg(F.count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    itemsets = (
        basket_items.join(support, "complaint_type")
        .groupBy(*basket_keys)
        .agg(expr("sort_array(collect_list((complaint_type, baskets))) AS types"))
        .filter("size(types) > 1")
        .groupBy("types")
        .agg(F.count("*").alias("weight"))
    )
    return (
        itemsets.selectExpr("types", "weight", "posexplode(types) AS (index, a)")
        .selectExpr("weight", "a", "explode(slice(types, index + 2, size(types))) AS b")
        .groupBy(
            expr("a.complaint_type AS type_a"),
            expr("b.complaint_type AS type_b"),
            expr("a.baskets AS baskets_a"),
            expr("b.baskets AS baskets_b"),
        )
        .agg(F.sum("weight").alias("baskets_both"))
        .filter(col("baskets_both") >= min_baskets)
        .select("type_a", "type_b", "baskets_both", "baskets_a", "baskets_b")
        .withColumn(
            "lift",
            col("baskets_both") * total_baskets / expr("double(baskets_a) * baskets_b"),
        )
    )


def recurrence_after_closure(requests: DataFrame, within_hours: int = 720) -> DataFrame:
    """Compute the rate at which closed complaints recur at the same address, per agency and type.

    Creation and closure events form one timeline per address and type. Each closure is matched to
    the next creation event on the same day, falling back to the earliest one on a later day.
    """
    keys = ["address", "complaint_type"]
    created_seconds = epoch_seconds(col("created_at"))
    closed_seconds = when(
        expr("closed_at >= created_at"), epoch_seconds(col("closed_at"))
    )
    events = materialize(
        _filter_address_complaints(requests)
        .select(
            *keys,
            "agency",
            created_seconds.alias("filing"),
            closed_seconds.alias("closing"),
        )
        .selectExpr(
            *keys,
            "stack(2, filing, true, null, closing, false, agency) AS (second, is_filing, agency)",
        )
        .filter("second IS NOT NULL")
        .groupBy(*keys, "second", "is_filing", "agency")
        .agg(F.count("*").alias("copies"))
        .withColumn("day", floor(col("second") / DAY_SECONDS))
    )
    earliest_creation = F.min(when(col("is_filing"), col("second")))
    later_days_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rest_of_day_window = (
        Window.partitionBy(*keys, "day")
        .orderBy(desc("second"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_creation_by_day = (
        events.groupBy(*keys, "day")
        .agg(earliest_creation.alias("first_filing"))
        .select(
            *keys,
            "day",
            F.min("first_filing").over(later_days_window).alias("on_later_day"),
        )
    )
    recurrence_filter = f"FILTER (WHERE wait <= {within_hours * HOUR_SECONDS})"
    return (
        events.withColumn("on_same_day", earliest_creation.over(rest_of_day_window))
        .filter("NOT is_filing")
        .join(next_creation_by_day, [*keys, "day"])
        .withColumn("wait", expr("coalesce(on_same_day, on_later_day) - second"))
        .groupBy("agency", "complaint_type")
        .agg(
            expr("sum(copies) AS closures"),
            expr(f"coalesce(sum(copies) {recurrence_filter}, 0) AS recurred"),
            expr(f"sum(double(copies) * wait) {recurrence_filter} AS waited"),
        )
        .withColumns(
            {
                "recurrence_rate": expr("recurred / closures"),
                "avg_hours_to_recur": expr(
                    f"try_divide(waited, recurred) / {HOUR_SECONDS}"
                ),
            }
        )
        .drop("waited")
    )
