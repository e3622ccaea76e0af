"""Request volume reports by time and complaint type. Each report scans the requests once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    desc,
    expr,
    lag,
    lit,
    ntile,
    row_number,
    unix_date,
    when,
    year,
)

from civitally.functions.times import HOUR_SECONDS, month_start
from civitally.operators.joins import join_null_safe
from civitally.operators.marts import closed_count
from civitally.operators.requests import (
    filter_dated,
    response_seconds,
    with_clean_borough,
)
from civitally.operators.series import daily_counts, date_span, fill_calendar
from civitally.storage.scratch import materialize

WEEKDAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Exactly 52 weeks, so year-over-year comparisons align on the same weekday.
_YEAR_DAYS = 364


def _with_month(requests: DataFrame) -> DataFrame:
    dated = with_clean_borough(filter_dated(requests))
    return dated.withColumn("month", month_start("created_date"))


def monthly_rollup(requests: DataFrame) -> DataFrame:
    """Aggregate monthly metrics with subtotals; ``level`` is a row's number of grouping keys (0-3).

    Means are weighted by request at every level. Requests are pre-aggregated at the finest grain,
    so the rollup expands aggregated rows instead of individual requests.
    """
    keys = ["month", "borough", "complaint_type"]
    seconds = response_seconds().cast("double")
    return (
        _with_month(requests)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("requests_count"),
            closed_count(),
            F.sum(seconds).alias("seconds"),
            F.count(seconds).alias("timed"),
        )
        .rollup(*keys)
        .agg(
            expr(f"{len(keys)} - bit_count(grouping_id()) AS level"),
            expr("sum(requests_count) AS requests_count"),
            expr("sum(closed_count) AS closed_count"),
            expr(
                f"try_divide(sum(seconds), sum(timed)) / {HOUR_SECONDS} AS avg_response_hours"
            ),
        )
        .select("level", *keys, "requests_count", "closed_count", "avg_response_hours")
    )


def top_complaints(requests: DataFrame, count: int = 5) -> DataFrame:
    """Return the top complaint types per borough and month, with share and prior-month rank."""
    borough_month_window = Window.partitionBy("month", "borough")
    rank_window = borough_month_window.orderBy(desc("requests_count"), "complaint_type")
    lag_window = Window.partitionBy("borough", "complaint_type").orderBy("month")
    has_prior_month = lag("month").over(lag_window) == add_months("month", -1)
    return (
        _with_month(requests.filter("complaint_type IS NOT NULL"))
        .groupBy("month", "borough", "complaint_type")
        .agg(F.count("*").alias("requests_count"))
        .select(
            "month",
            "borough",
            row_number().over(rank_window).alias("type_rank"),
            "complaint_type",
            "requests_count",
            (
                col("requests_count")
                / F.sum("requests_count").over(borough_month_window)
            ).alias("share"),
        )
        .withColumn(
            "previous_rank", when(has_prior_month, lag("type_rank").over(lag_window))
        )
        .filter(col("type_rank") <= count)
    )


def rolling_demand(requests: DataFrame) -> DataFrame:
    """Return gap-filled daily counts per borough, with trailing means and a year-to-date sum."""
    counts = daily_counts(requests, ["borough"])
    daily_window = Window.partitionBy("borough").orderBy("day")
    ytd_window = Window.partitionBy("borough", year("day")).orderBy("day")

    def trailing_mean(days: int) -> Column:
        mean = avg("requests_count").over(daily_window.rowsBetween(1 - days, 0))
        return when(row_number().over(daily_window) >= days, mean).alias(
            f"mean_{days}d"
        )

    return fill_calendar(counts, ["borough"], date_span(counts)).select(
        "borough",
        col("day").alias("metric_date"),
        "requests_count",
        trailing_mean(7),
        trailing_mean(28),
        F.sum("requests_count").over(ytd_window).alias("year_to_date"),
    )


def year_over_year_change(requests: DataFrame) -> DataFrame:
    """Compare monthly counts per complaint type year over year, starting in the second year."""
    counts = materialize(
        _with_month(requests)
        .groupBy("month", "complaint_type")
        .agg(F.count("*").alias("total"))
    )
    span = date_span(counts, "month")
    stack_expr = "stack(2, month, total, 0L, add_months(month, 12), 0L, total)"
    change_expr = "try_divide(100 * (requests_count - prior_count), prior_count)"
    return (
        counts.selectExpr("complaint_type", f"{stack_expr} AS (month, own, prior)")
        .filter(col("month").between(add_months(span.first, 12), span.last))
        .groupBy("month", "complaint_type")
        .agg(F.sum("own").alias("requests_count"), F.sum("prior").alias("prior_count"))
        .withColumn("change_percent", expr(change_expr))
    )


def hour_weekday_profile(requests: DataFrame) -> DataFrame:
    """Count each agency's requests by hour of day and weekday, including all 24 hours."""
    agency_counts = (
        filter_dated(requests)
        .groupBy("agency", expr("hour(created_at) * 7 + weekday(created_date) AS cell"))
        .agg(F.count("*").alias("total"))
        .groupBy("agency")
        .agg(expr("map_from_entries(collect_list((cell, total))) AS week"))
    )
    return agency_counts.selectExpr(
        "*", "explode(sequence(0, 23)) AS hour_of_day"
    ).selectExpr(
        "agency",
        "hour_of_day",
        *[
            f"coalesce(try_element_at(week, hour_of_day * 7 + {weekday}), 0) AS {name}"
            for weekday, name in enumerate(WEEKDAY_NAMES)
        ],
    )


def demand_spikes(
    requests: DataFrame, weeks: int = 8, threshold: float = 3.0
) -> DataFrame:
    """Detect days when a complaint type's count far exceeds its trailing same-weekday median.

    The score is the excess in Poisson standard deviations. Days without requests count as zero
    in the median but are never generated as rows, since they cannot be spikes.
    """
    counts = daily_counts(requests, ["complaint_type"])
    weekday_window = (
        Window.partitionBy("complaint_type", F.weekday("day"))
        .orderBy(unix_date("day"))
        .rangeBetween(-7 * weeks, -7)
    )
    zero_padded_expr = (
        f"concat(array_repeat(0L, {weeks} - size(earlier)), sort_array(earlier))"
    )
    return (
        counts.withColumn(
            "earlier", collect_list("requests_count").over(weekday_window)
        )
        .filter(col("day") >= date_add(date_span(counts).first, 7 * weeks))
        .withColumn("earlier", expr(zero_padded_expr))
        .selectExpr(
            "day AS metric_date",
            "complaint_type",
            "requests_count",
            f"(earlier[{(weeks - 1) // 2}] + earlier[{weeks // 2}]) / 2 AS baseline",
        )
        .withColumn("score", expr("(requests_count - baseline) / sqrt(baseline + 1)"))
        .filter(col("score") >= threshold)
    )


def demand_shifts(
    requests: DataFrame,
    min_days: int = 56,
    min_ratio: float = 1.25,
    min_score: float = 10.0,
) -> DataFrame:
    """Detect sustained volume shifts per complaint type and the date each one began.

    Each day is paired with the same weekday a year earlier to remove seasonality, so less than a
    year of history yields no results. Every day is evaluated as a change point over the following
    year, which must contain at least ``min_days`` pairs. The score is the log-likelihood ratio of
    separate before and after shares of all requests versus one pooled share, which controls for
    citywide surges and growth.

    With large samples, any difference is significant. The best change point is therefore reported
    only if the type's share and count both changed by ``min_ratio``, and its share changed by the
    square root of that ratio in every quarter of the period, which excludes temporary surges.
    """
    counts = daily_counts(requests, ["complaint_type"])
    daily_window = Window.partitionBy("complaint_type").orderBy("day")
    current = {"own": col("requests_count"), "city": col("city_count")}
    count_cols = {f"{name}_after": count for name, count in current.items()}
    count_cols |= {
        f"{name}_before": lag(current[name], _YEAR_DAYS).over(daily_window)
        for name in current
    }
    is_valid_pair = coalesce(expr("city_before > 0 AND city_after > 0"), lit(False))
    pairs = materialize(
        fill_calendar(counts, ["complaint_type"], date_span(counts))
        .withColumn("city_count", expr("sum(requests_count) OVER (PARTITION BY day)"))
        .withColumns(count_cols)
        .select(
            "complaint_type",
            "day",
            *[when(is_valid_pair, col(c)).alias(c) for c in count_cols],
        )
    )

    next_year_window = daily_window.rowsBetween(0, _YEAR_DAYS - 1)
    pooled_share_expr = "(own_before + own_after) / (city_before + city_after)"
    shares = {
        f"share_{period}": expr(f"own_{period} / city_{period}")
        for period in ("before", "after")
    }
    score_expr = " + ".join(
        f"if(own_{period} = 0, 0, own_{period} * ln(share_{period} / ({pooled_share_expr})))"
        for period in ("before", "after")
    )
    candidate_struct = (
        "(day AS shift_date, share_before, share_after, score, own_before, own_after)"
    )
    change_points = (
        pairs.withColumn("days", F.count("own_after").over(next_year_window))
        .withColumns({name: F.sum(name).over(next_year_window) for name in count_cols})
        .filter(col("days") >= min_days)
        .withColumns(shares)
        .withColumn("score", expr(f"round({score_expr}, 6)"))
        .groupBy("complaint_type")
        .agg(expr(f"min_by({candidate_struct}, (-score, day)) AS best"))
        .select("complaint_type", "best.*")
        .withColumn("move", _shift_direction("share", min_ratio))
        .filter(
            (col("score") >= min_score)
            & (col("move") * _shift_direction("own", min_ratio) == 1)
        )
        .drop("own_before", "own_after")
    )
    return (
        join_null_safe(
            pairs.dropna(subset="own_after"), change_points, ["complaint_type"]
        )
        .filter(datediff("day", "shift_date").between(0, _YEAR_DAYS - 1))
        .withColumn("quarter", ntile(4).over(daily_window))
        .groupBy(*change_points.columns, "quarter")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumns(
            {"part_before": shares["share_before"], "part_after": shares["share_after"]}
        )
        .groupBy(*change_points.columns)
        .agg(
            bool_and(_shift_direction("part", min_ratio**0.5) == col("move")).alias(
                "lasts"
            )
        )
        .filter("lasts")
        .drop("move", "lasts")
    )


def _shift_direction(metric: str, ratio: float) -> Column:
    """Return 1 if a metric rose by a factor above ``ratio``, -1 if it fell likewise, else 0."""
    before = col(f"{metric}_before")
    after = col(f"{metric}_after")
    return (after > before * ratio).cast("int") - (before > after * ratio).cast("int")
