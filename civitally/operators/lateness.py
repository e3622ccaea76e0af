"""Late-closure rates adjusted for complaint type mix.

Some complaint types always take longer than others, so an area or month can look slow purely
because of its complaint mix. Both reports separate that effect from service performance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    try_divide,
)

from civitally.functions.times import month_start
from civitally.operators.quality import has_real_zip
from civitally.operators.requests import where_parsed

# A request is late unless it is closed within this many days.
LATE_DAYS = 7


def is_late(response_hours: Column) -> Column:
    """Return whether the response time exceeds ``LATE_DAYS`` or is null (request still open)."""
    return response_hours.isNull() | (response_hours > 24 * LATE_DAYS)


def _filter_matured(requests: DataFrame) -> DataFrame:
    """Keep requests old enough to assess for lateness, excluding negative response times."""
    max_date = requests.agg(F.max("created_date")).scalar()
    is_matured = datediff(max_date, "created_date") > LATE_DAYS
    has_valid_duration = expr("coalesce(response_time_hours >= 0, true)")
    return where_parsed(
        requests.withColumn("counts", is_matured & has_valid_duration), "counts"
    )


def _count_late_requests(matured: DataFrame, *keys: Column | str) -> DataFrame:
    return matured.groupBy(*keys, "complaint_type").agg(
        count("*").alias("requests"),
        count_if(is_late(col("response_time_hours"))).alias("late"),
    )


def lateness_by_zip(requests: DataFrame) -> DataFrame:
    """Compare observed and expected late requests per ZIP code, given its complaint type mix.

    Uses indirect standardisation: each request's expected late rate is the citywide rate for its
    complaint type. A ``z_score`` beyond 3 is unlikely to be due to chance.
    """
    type_window = Window.partitionBy("complaint_type")
    return (
        _count_late_requests(
            _filter_matured(requests).filter(has_real_zip()), "incident_zip"
        )
        .withColumn(
            "rate",
            F.sum("late").over(type_window) / F.sum("requests").over(type_window),
        )
        .groupBy("incident_zip")
        .agg(
            expr("sum(requests) AS requests_count"),
            expr("sum(late) AS late_requests"),
            expr("sum(requests * rate) AS expected_late"),
            expr("sqrt(sum(requests * rate * (1 - rate))) AS spread"),
        )
        .withColumn(
            "z_score", expr("try_divide(late_requests - expected_late, spread)")
        )
        .drop("spread")
    )


def lateness_change(requests: DataFrame) -> DataFrame:
    """Compute each agency's monthly late rate and decompose its month-over-month change.

    Kitagawa's decomposition splits the change exactly: ``mix_effect`` comes from changes in the
    complaint type mix, and ``pace_effect`` from changes in the late rate within each type.
    """
    counts = _count_late_requests(
        _filter_matured(requests), "agency", month_start("created_date").alias("month")
    )
    stack_expr = """stack(2,
        month, requests, late, 0L, 0L,
        add_months(month, 1), 0L, 0L, requests, late) AS (month, new, new_late, old, old_late)"""
    month_window = Window.partitionBy("agency", "month")
    terms = {}
    for period, other_period in (("new", "old"), ("old", "new")):
        terms[f"{period}_weight"] = try_divide(
            col(period), F.sum(period).over(month_window)
        )
        # A type present in only one of the two months contributes only to the mix effect.
        rate, other_rate = (
            try_divide(f"{name}_late", name) for name in (period, other_period)
        )
        terms[f"{period}_rate"] = coalesce(rate, other_rate)
    return (
        counts.selectExpr("agency", "complaint_type", stack_expr)
        .groupBy("agency", "month", "complaint_type")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("new", "new_late", "old", "old_late")
            ]
        )
        .withColumns(terms)
        .filter("new_weight IS NOT NULL AND old_weight IS NOT NULL")
        .groupBy("agency", "month")
        .agg(
            expr("sum(new_late) / sum(new) AS late_share"),
            expr("sum(old_late) / sum(old) AS prior_late_share"),
            expr(
                "sum((new_weight - old_weight) * (new_rate + old_rate) / 2) AS mix_effect"
            ),
            expr(
                "sum((new_rate - old_rate) * (new_weight + old_weight) / 2) AS pace_effect"
            ),
        )
    )
