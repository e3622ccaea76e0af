"""Forecasts and decompositions of daily series by segment, such as borough and complaint type."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    expr,
    least,
    lit,
    median,
    sequence,
    when,
)

from civitally.functions.times import week_start
from civitally.models.forecast import (
    FORECAST_DAYS,
    PRODUCTION_SPEC,
    dated_forecast,
    forecast_fit,
)
from civitally.operators.joins import join_null_safe
from civitally.operators.series import DateSpan, date_span, distinct_days, fill_calendar
from civitally.storage.scratch import create_small_dataframe

# Prior weight, in requests, of a segment's long-run share when blended with its recent share.
_LONG_RUN_WEIGHT = 20


def smoothing_weights(days: Sequence[dt.date], alpha: float) -> np.ndarray:
    """Compute the weight of each day's count in the final forecast for each weekday.

    The state is seven weekday offsets and a level. Each day applies a linear update that is the
    same for all series, so the updates are composed once, in reverse chronological order.
    """
    observation_matrix = np.column_stack([np.eye(7), np.ones(7)])
    sensitivity = observation_matrix.copy()
    weights = np.empty((len(days), 7))
    for index in reversed(range(len(days))):
        observation_vector = observation_matrix[days[index].weekday()]
        weights[index] = alpha * sensitivity @ observation_vector
        sensitivity -= np.outer(weights[index], observation_vector)
    return weights


def smoothed_forecast(
    counts: DataFrame,
    keys: Sequence[str],
    alpha: float = 0.2,
    periods: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast each series by seasonal exponential smoothing, with a level and weekday offsets.

    Smoothing is linear, so a forecast is a weighted sum of the series' counts and needs no sorting
    or zero-filling. Days with no rows in any series are treated as missed loads and skipped.
    """
    days = distinct_days(counts, "day")
    rows = zip(days, smoothing_weights(days, alpha).tolist())
    weights = create_small_dataframe(
        counts.sparkSession, rows, "day date, weights array<double>"
    )
    weighted_sums = ", ".join(
        f"sum(requests_count * weights[{weekday}])" for weekday in range(7)
    )
    last_date = lit(max(days, default=None)).cast("date")
    return (
        counts.join(weights, "day")
        .groupBy(*keys)
        .agg(expr(f"array({weighted_sums}) AS week"))
        .withColumn(
            "forecast_date", explode(sequence(last_date + 1, last_date + periods))
        )
        .selectExpr(
            *keys,
            "forecast_date",
            "round(greatest(week[weekday(forecast_date)], 0), 4) AS predicted_requests",
        )
    )


def reconciled_forecasts(counts: DataFrame, periods: int = FORECAST_DAYS) -> DataFrame:
    """Return hierarchically reconciled forecasts at the city, borough and complaint type levels.

    Boroughs have enough volume to model directly, but most complaint types do not. Each borough's
    forecast is therefore disaggregated by its types' recent shares, and the city forecast is the
    sum over boroughs.
    """
    recent_days = 7 * PRODUCTION_SPEC.recent_weeks
    span = date_span(counts)
    recent_start = date_sub(span.last, recent_days - 1)
    training_span = DateSpan(least(span.first, recent_start), span.last)
    borough_counts = fill_calendar(counts, ["borough"], training_span)
    models = forecast_fit(borough_counts, "day", "requests_count", ["borough"])

    borough_window = Window.partitionBy("borough")
    recent_count = when(col("day") >= recent_start, col("requests_count")).otherwise(0)
    long_run_share = col("history_requests") / F.sum("history_requests").over(
        borough_window
    )
    shares = (
        counts.groupBy("borough", "complaint_type")
        .agg(
            F.sum("requests_count").alias("history_requests"),
            F.sum(recent_count).alias("recent"),
        )
        .withColumn(
            "share",
            (col("recent") + _LONG_RUN_WEIGHT * long_run_share)
            / (F.sum("recent").over(borough_window) + _LONG_RUN_WEIGHT),
        )
    )
    group_cols = ["forecast_date", "borough", "complaint_type"]
    return (
        join_null_safe(
            shares, dated_forecast(models, periods, ["borough"]), ["borough"]
        )
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            expr(
                "array('segment', 'borough', 'city')[bit_count(grouping_id())] AS level"
            ),
            expr("sum(history_requests) AS history_requests"),
            expr("sum(share * predicted_requests) AS predicted_requests"),
        )
        .select(
            "level",
            *group_cols[1:],
            "forecast_date",
            "history_requests",
            "predicted_requests",
        )
    )


def median_polish(
    counts: DataFrame, keys: Sequence[str], iterations: int = 6
) -> DataFrame:
    """Decompose each series' full weeks into fitted values and residuals by Tukey's median polish.

    Medians are robust to outliers such as storm days, which therefore show up in the residuals.
    Each series is shuffled once; the iterations only re-sort within partitions.
    """
    span = date_span(counts)
    full_weeks = DateSpan(week_start(span.first + 6), week_start(span.last + 1) - 1)
    week_window = Window.partitionBy(*keys, week_start("day"))
    weekday_window = Window.partitionBy(*keys, F.weekday("day"))
    steps = [
        col("residual") - median("residual").over(w)
        for w in (week_window, weekday_window)
    ]
    residuals = fill_calendar(counts, keys, full_weeks).withColumn(
        "residual", col("requests_count").cast("double")
    )
    for step in steps * iterations:
        residuals = residuals.withColumn("residual", step)
    return residuals.selectExpr(
        *keys,
        "day AS metric_date",
        "requests_count",
        "requests_count - residual AS usual_requests",
        "residual",
    )
