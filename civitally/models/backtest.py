"""Out-of-sample backtesting, interval calibration and monitoring for forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_sub,
    expr,
    percentile,
    sqrt,
    try_divide,
    weekday,
)

from civitally.functions.numbers import error_terms
from civitally.models.forecast import (
    FORECAST_DAYS,
    PRODUCTION_SPEC,
    ModelSpec,
    dated_forecast,
    fit_totals,
)
from civitally.models.refits import rolling_fits
from civitally.operators.joins import join_null_safe
from civitally.operators.series import DateSpan, date_span, fill_calendar

HOLDOUT_DAYS = 60


def holdout_config(totals: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return a single-row config that holds out the last ``days`` calendar days of ``totals``."""
    return totals.selectExpr(
        "max(target_date) AS max_date",
        f"max(target_date) - {days - 1} AS test_start",
        "max(target_date) AS test_end",
        f"{days} AS test_horizon_days",
    )


def train_split(totals: DataFrame, config: DataFrame) -> DataFrame:
    """Return the daily totals before the holdout period."""
    return totals.filter(col("target_date") < config.select("test_start").scalar())


def holdout_actuals(totals: DataFrame, config: DataFrame) -> DataFrame:
    """Return ``date`` and ``actual_requests`` for the observed holdout days."""
    start = config.select("test_start").scalar()
    end = config.select("test_end").scalar()
    return totals.filter(col("target_date").between(start, end)).selectExpr(
        "target_date AS date", "total_requests AS actual_requests"
    )


def point_predictions(model: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """``date`` and ``predicted_requests`` for the days after the model's last training date."""
    return dated_forecast(model, days).selectExpr(
        "forecast_date AS date", "predicted_requests"
    )


def holdout_predictions(totals: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Fit the production model on the training split and predict the next ``days`` days."""
    return point_predictions(
        fit_totals(train_split(totals, holdout_config(totals, days))), days
    )


def compare_predictions(actuals: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join actuals to predictions on ``date``."""
    return actuals.join(predictions, "date", "left")


def error_scores() -> list[Column]:
    """Return count, MAE, RMSE and MAPE (in percent) aggregates over rows with a prediction.

    Rows with an actual of zero are excluded from MAPE only.
    """
    error = error_terms(col("predicted_requests"), col("actual_requests"))
    return [
        count("predicted_requests").alias("n_days"),
        avg(error.absolute).alias("mae"),
        sqrt(avg(error.squared)).alias("rmse"),
        avg(error.percent).alias("mape_percent"),
    ]


def forecast_errors(comparison: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics from daily actuals and predictions, overall or grouped by ``keys``."""
    return comparison.groupBy(*keys).agg(*error_scores())


def backtest(totals: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Compare daily actuals with predictions over the holdout period.

    A data gap just before the holdout leaves the last holdout days without predictions.
    """
    actuals = holdout_actuals(totals, holdout_config(totals, days))
    return compare_predictions(actuals, holdout_predictions(totals, days))


def seasonal_naive_backtest(
    counts: DataFrame, keys: Sequence[str], days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Compute holdout errors per series for a baseline that repeats the last training week.

    A day with no rows in any series is treated as a missed load and falls back to the same weekday
    of the previous week.
    """
    last_date = date_span(counts).last
    start = date_sub(last_date, days - 1)
    daily = counts.withColumn("weekday", weekday("day"))
    # Safe to broadcast: one row per weekday.
    baseline_days = broadcast(
        daily.filter(col("day") < start)
        .groupBy("weekday")
        .agg(F.max("day").alias("repeated_day"))
    )
    baseline = (
        daily.join(baseline_days, "weekday")
        .filter("day = repeated_day")
        .selectExpr(*keys, "weekday", "requests_count AS repeated_count")
    )
    holdout = (
        fill_calendar(counts, keys, DateSpan(start, last_date))
        .withColumn("weekday", weekday("day"))
        .join(baseline_days, "weekday", "left")
    )
    comparison = join_null_safe(
        holdout, baseline, [*keys, "weekday"], "left"
    ).selectExpr(
        *keys,
        "requests_count AS actual_requests",
        "if(repeated_day IS NULL, null, coalesce(repeated_count, 0)) AS predicted_requests",
    )
    return forecast_errors(comparison, keys)


def rolling_origin_backtest(
    counts: DataFrame,
    keys: Sequence[str],
    specs: Sequence[ModelSpec] = (PRODUCTION_SPEC,),
    horizon: int = FORECAST_DAYS,
    min_days: int = 90,
) -> DataFrame:
    """Refit each series and spec at origins ``horizon`` days apart and join forecasts to actuals.

    Origins step back from the last date. Each needs at least ``min_days`` observed days of history
    and one observed day to predict.
    """
    models = (
        rolling_fits(counts, keys, specs, date_span(counts).last, horizon)
        .filter(col("observed_days") >= min_days)
        .withColumn("origin_date", col("last_date"))
    )
    forecasts = dated_forecast(models, horizon, [*keys, "origin_date", "design_name"])
    actuals = counts.selectExpr(
        *keys, "day AS forecast_date", "requests_count AS actual_requests"
    )
    return join_null_safe(forecasts, actuals, [*keys, "forecast_date"]).selectExpr(
        *keys,
        "design_name",
        "origin_date",
        "datediff(forecast_date, origin_date) AS horizon_days",
        "actual_requests",
        "predicted_requests",
        "lower_bound",
        "upper_bound",
    )


def errors_by_horizon(trials: DataFrame) -> DataFrame:
    """Compute error metrics and interval coverage per horizon for a rolling-origin backtest."""
    coverage = expr("avg(int(actual_requests BETWEEN lower_bound AND upper_bound))")
    return trials.groupBy("horizon_days").agg(
        *error_scores(), coverage.alias("interval_coverage")
    )


def calibrate_bounds(
    forecasts: DataFrame, trials: DataFrame, keys: Sequence[str], level: float = 0.95
) -> DataFrame:
    """Calibrate prediction intervals to cover ``level`` of each series' backtest trials.

    The model's intervals are symmetric, but storms only increase request volume. The calibrated
    bounds use empirical error quantiles, scaled by the Poisson noise of the predicted count. A
    series with too few ``trials`` to have one in each tail keeps the model's bounds, as recorded
    in ``bounds_method``.
    """
    noise = "sqrt(1 + abs(predicted_requests))"
    tail = round((1 - level) / 2, 9)
    scaled_error = expr(f"(actual_requests - predicted_requests) / {noise}")
    # A series has at most one trial per day.
    quantiles = trials.groupBy(*keys).agg(
        count("*").alias("trials"),
        percentile(scaled_error, [tail, 1 - tail]).alias("misses"),
    )
    bounds = {
        "lower_bound": f"greatest(predicted_requests + least(misses[0], 0) * {noise}, 0)",
        "upper_bound": f"predicted_requests + greatest(misses[1], 0) * {noise}",
    }
    bound_columns = {
        name: expr(f"if(trials * {tail} >= 1, {bound}, {name})")
        for name, bound in bounds.items()
    }
    bound_columns["bounds_method"] = expr(
        f"if(trials * {tail} >= 1, 'past_errors', 'model')"
    )
    calibrated = join_null_safe(forecasts, quantiles, keys, "left").withColumns(
        bound_columns
    )
    return calibrated.fillna(0, ["trials"]).drop("misses")


def track_forecast(results: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare a published forecast with the daily actuals observed since.

    ``tracking_signal`` is the cumulative error divided by the running mean absolute error. It stays
    near 0 while errors cancel, and grows by about 1 per day while demand exceeds the forecast.
    """
    actuals = totals.selectExpr(
        "target_date AS forecast_date", "total_requests AS actual_requests"
    )
    error = expr("actual_requests - predicted_requests")
    cumulative = Window.partitionBy("generated_at").orderBy("forecast_date")
    signal = try_divide(
        F.sum(error).over(cumulative), avg(F.abs(error)).over(cumulative)
    )
    return results.join(actuals, "forecast_date").select(
        "forecast_date",
        "actual_requests",
        "predicted_requests",
        "lower_bound",
        "upper_bound",
        expr(
            "actual_requests NOT BETWEEN lower_bound AND upper_bound AS is_outside_band"
        ),
        signal.alias("tracking_signal"),
    )
