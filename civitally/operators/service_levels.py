"""Service-level metrics: response times, closure rates and backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    last_day,
    least,
    lit,
    product,
    when,
)

from civitally.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    epoch_seconds,
    month_start,
    seconds_between,
    week_start,
)
from civitally.operators.joins import broadcast_if_small, join_null_safe
from civitally.operators.ordered import exact_quantiles, running_total
from civitally.operators.requests import (
    filter_dated,
    filter_timed,
    response_seconds,
    where_parsed,
    with_clean_borough,
)
from civitally.operators.series import date_span, fill_calendar
from civitally.storage.scratch import materialize

REPORTED_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def _with_duration(requests: DataFrame) -> DataFrame:
    return filter_timed(requests).withColumn("seconds", response_seconds())


def response_time_percentiles(requests: DataFrame) -> DataFrame:
    """Compute the exact median, tail percentiles and maximum of each agency's response times."""
    quantiles = {**REPORTED_PERCENTILES, "max_hours": 1.0}
    return exact_quantiles(
        _with_duration(requests), ["agency"], "seconds", quantiles
    ).selectExpr(
        "agency",
        "group_rows AS timed_requests",
        *[f"{name} / {HOUR_SECONDS} AS {name}" for name in quantiles],
    )


def slow_request_outliers(requests: DataFrame, spread: float = 3.0) -> DataFrame:
    """Return requests whose response time exceeds Q3 + ``spread`` * IQR for their complaint type."""
    durations = _with_duration(requests)
    quartiles = exact_quantiles(
        durations, ["complaint_type"], "seconds", {"q1": 0.25, "q3": 0.75}
    )
    upper_fences = quartiles.selectExpr(
        "complaint_type", f"q3 + {spread}D * (q3 - q1) AS fence"
    )
    return (
        join_null_safe(durations, broadcast_if_small(upper_fences), ["complaint_type"])
        .filter("seconds > fence")
        .selectExpr(
            "unique_key_str",
            "complaint_type",
            "created_at",
            "response_time_hours",
            f"fence / {HOUR_SECONDS} AS fence_hours",
        )
    )


def open_backlog_daily(requests: DataFrame) -> DataFrame:
    """Compute each agency's daily opened count, closed count and backlog.

    Requests that closed before their creation are not counted, but still extend the date range.
    """
    flows = materialize(
        filter_dated(requests)
        .selectExpr(
            "agency",
            "coalesce(closed_at >= created_at, true) AS plausible",
            "stack(2, created_date, 1, 0, closed_date, 0, 1) AS (day, opened, closed)",
        )
        .filter("day IS NOT NULL")
        .groupBy("agency", "plausible", "day")
        .agg(
            F.sum("opened").alias("opened_count"), F.sum("closed").alias("closed_count")
        )
    )
    span = date_span(flows.filter("opened_count > 0"))
    count_columns = ["opened_count", "closed_count"]
    return fill_calendar(
        flows.filter("plausible"), ["agency"], span, count_columns
    ).selectExpr(
        "agency",
        "day AS metric_date",
        *count_columns,
        "sum(opened_count - closed_count) OVER (PARTITION BY agency ORDER BY day) AS backlog",
    )


def backlog_aging(requests: DataFrame) -> DataFrame:
    """Count each agency's open requests at every month end, bucketed by age in days.

    Requests with the same creation date and closing month age identically, so they are
    pre-aggregated and only the counts are exploded across month ends.
    """
    cohorts = materialize(
        filter_dated(requests)
        .groupBy(
            "agency", "created_date", month_start("closed_date").alias("closed_month")
        )
        .agg(count("*").alias("copies"))
    )
    last_month = month_start(date_span(cohorts, "created_date").last)
    age_buckets = {
        "age_0_6": "age < 7",
        "age_7_29": "age BETWEEN 7 AND 29",
        "age_30_89": "age BETWEEN 30 AND 89",
        "age_90_plus": "age >= 90",
    }
    return (
        cohorts.withColumn("first_open", month_start("created_date"))
        .withColumn("last_open", least(add_months("closed_month", -1), last_month))
        .filter("first_open <= last_open")
        .selectExpr(
            "*", "explode(sequence(first_open, last_open, INTERVAL 1 MONTH)) AS month"
        )
        .withColumn("month_end", last_day("month"))
        .withColumn("age", datediff("month_end", "created_date"))
        .groupBy("month_end", "agency")
        .agg(
            *[
                expr(f"sum(if({condition}, copies, 0)) AS {name}")
                for name, condition in age_buckets.items()
            ],
            F.max("age").alias("oldest_days"),
        )
    )


def closure_cohorts(
    requests: DataFrame, limits: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the share of requests closed within each limit in days, by creation week and borough.

    A share is null until every request in the cohort has been observed for that many days.
    """
    seconds = response_seconds()
    cohorts = materialize(
        with_clean_borough(filter_dated(requests))
        .groupBy(week_start("created_date").alias("week_start"), "borough")
        .agg(
            count("*").alias("requests_count"),
            F.max("created_date").alias("last_day"),
            *[
                count_if(seconds.between(0, n * DAY_SECONDS)).alias(f"in_{n}")
                for n in limits
            ],
        )
    )
    days_since_week_end = (
        datediff(date_span(cohorts, "last_day").last, "week_start") - 7
    )
    shares = [
        when(days_since_week_end >= n, expr(f"in_{n} / requests_count")).alias(
            f"share_{n}d"
        )
        for n in limits
    ]
    return cohorts.select("week_start", "borough", "requests_count", *shares)


def closure_survival(requests: DataFrame) -> DataFrame:
    """Estimate the share of each agency's requests still open by age in days, using Kaplan-Meier.

    Observation ends at the latest creation time; requests still open then are right-censored.
    """
    observed = (
        filter_dated(requests)
        .withColumn("cutoff", requests.agg(F.max("created_at")).scalar())
        .withColumn(
            "age", seconds_between(col("created_at"), least("closed_at", "cutoff"))
        )
    )
    age_window = Window.partitionBy("agency").orderBy("age_days")
    age_desc_window = Window.partitionBy("agency").orderBy(desc("age_days"))
    return (
        where_parsed(observed, "age >= 0")
        .groupBy("agency", expr(f"int(age div {DAY_SECONDS}) AS age_days"))
        .agg(
            count("*").alias("ended"), expr("count_if(closed_at <= cutoff) AS closures")
        )
        .select(
            "agency",
            "age_days",
            F.sum("ended").over(age_desc_window).alias("at_risk"),
            "closures",
            expr("ended - closures AS censored"),
        )
        .withColumn(
            "still_open", product(expr("1 - closures / at_risk")).over(age_window)
        )
    )


def backlog_clearance(
    survival: DataFrame, horizons: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate each agency's backlog closures within N days from ``closure_survival`` output.

    Each open request is weighted by its probability of closing within the horizon given its age,
    so an older backlog clears more slowly than a newer one of the same size.
    """
    age_window = Window.partitionBy("agency").orderBy("age_days")
    survival_prob = product(expr("1 - closures / at_risk"))
    expected_closures = {
        f"expected_closures_{days}d": col("censored")
        * (1 - coalesce(survival_prob.over(age_window.rangeBetween(1, days)), lit(1)))
        for days in horizons
    }
    return (
        survival.withColumns({"open_requests": col("censored"), **expected_closures})
        .groupBy("agency")
        .agg(
            *[F.sum(name).alias(name) for name in ("open_requests", *expected_closures)]
        )
    )


def queue_depth_at_filing(requests: DataFrame) -> DataFrame:
    """For each request, count the agency's earlier requests still open when it was created.

    The depth is a running total of opened minus closed per second, joined back on creation time.
    """
    dated = filter_dated(requests).withColumn(
        "second", epoch_seconds(col("created_at"))
    )
    event_counts = materialize(
        dated.withColumn("waits", expr("int(coalesce(closed_at > created_at, true))"))
        .withColumn("closing", epoch_seconds(col("closed_at")))
        .selectExpr(
            "agency",
            "stack(2, second, waits, 0, closing, 0, waits) AS (second, up, down)",
        )
        .filter("second IS NOT NULL")
        .groupBy("agency", "second")
        .agg(F.sum("up").alias("opened"), F.sum("down").alias("closed"))
    )
    depths = running_total(
        event_counts, ["agency"], "second", expr("opened - closed")
    ).selectExpr("agency", "second", "running_total - opened AS queue_depth")
    return join_null_safe(dated, depths, ["agency", "second"], "left").select(
        "unique_key_str", "agency", "created_at", "queue_depth", "response_time_hours"
    )
