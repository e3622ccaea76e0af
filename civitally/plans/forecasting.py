"""Jobs that fit, store, publish and backtest volume forecasts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, expr

from civitally.models import backtest, forecast, next_day, seasons, segments, selection
from civitally.operators.series import daily_counts, date_span, fill_calendar
from civitally.plans.rebuilds import TRAINING_SERIES_QUERY, publish_training_view
from civitally.storage import tables
from civitally.storage.scratch import materialize
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DEMAND_MODEL = Table("models", "daily_requests")
FORECAST_RESULTS = Table(
    "marts",
    "forecast_results",
    "forecast_date date, predicted_requests double, lower_bound double, upper_bound double, "
    "generated_at timestamp_ntz",
)
FORECAST_TRACKING = Table(
    "marts",
    "forecast_tracking",
    "forecast_date date, actual_requests bigint, predicted_requests double, lower_bound double, "
    "upper_bound double, is_outside_band boolean, tracking_signal double",
)

EVAL_MODEL = Table("models", "daily_requests_eval")
EVAL_CONFIG = Table("marts", "eval_config")
EVAL_PREDICTIONS = Table("marts", "eval_predictions")
EVAL_DAILY = Table("marts", "eval_daily")
EVAL_METRICS = Table("marts", "eval_metrics")
EVAL_TABLES = (EVAL_CONFIG, EVAL_PREDICTIONS, EVAL_DAILY, EVAL_METRICS)

BOROUGH_TREND_MODELS = Table("models", "borough_trends")
ROLLING_TRIALS = Table("marts", "rolling_origin_trials")
ROLLING_ERRORS = Table("marts", "rolling_origin_errors")
CALIBRATED_FORECASTS = Table("marts", "calibrated_forecasts")
RECONCILED_FORECASTS = Table("marts", "reconciled_forecasts")
NEXT_DAY_MODEL = Table("models", "next_day_volume")
NEXT_DAY_HOLDOUT = Table("marts", "next_day_holdout")

SEASON_MODELS = Table("models", "complaint_seasons")
YEARLY_OUTLOOK = Table("marts", "yearly_outlook")

ACTIVE_DESIGNS = Table(
    "models", "designs", "level string, borough string, design_name string"
)
DESIGN_SELECTION = Table("ops", "design_selection")
SELECTED_MODELS = Table("models", "selected_models")
SELECTED_FORECASTS = Table("marts", "selected_forecasts")


def published_design(warehouse: Warehouse) -> forecast.ModelSpec:
    """Return the citywide model spec promoted by ``select_models``, or the default if none is."""
    if not warehouse.has(ACTIVE_DESIGNS):
        return forecast.PRODUCTION_SPEC
    active_row = warehouse.read(ACTIVE_DESIGNS).filter("level = 'city'").first()
    specs_by_name = {spec.name: spec for spec in selection.CANDIDATE_SPECS}
    return (
        specs_by_name[active_row.design_name]
        if active_row
        else forecast.PRODUCTION_SPEC
    )


def _fit_published_design(warehouse: Warehouse, series: DataFrame) -> DataFrame:
    spec = published_design(warehouse)
    return forecast.forecast_fit(series, "target_ts", "total_requests", design=spec)


def run_forecast(
    warehouse: Warehouse,
    periods: int = forecast.FORECAST_DAYS,
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """Refit the demand model to the stored daily totals and overwrite the published forecast."""
    fitted = _fit_published_design(warehouse, publish_training_view(warehouse))
    model = warehouse.replace(DEMAND_MODEL, fitted)
    results = forecast.forecast_results(model, periods, generated_at)
    return warehouse.replace(FORECAST_RESULTS, results)


def check_forecast(warehouse: Warehouse, signal_limit: float = 4) -> DataFrame:
    """Compare the published forecast with actuals and return the full tracking history.

    Run this before a refit overwrites the forecast: it writes the only record of published
    forecast accuracy. Logs a bias warning if the magnitude of the latest tracking signal exceeds
    ``signal_limit``.
    """
    results, totals = map(warehouse.read, (FORECAST_RESULTS, tables.DAILY_TOTALS))
    tracking = materialize(backtest.track_forecast(results, totals))
    if latest := tracking.orderBy(desc("forecast_date")).first():
        warehouse.merge(FORECAST_TRACKING, tracking, ["forecast_date"])
        if abs(latest.tracking_signal or 0) > signal_limit:
            direction = "above" if latest.tracking_signal > 0 else "below"
            log.warning(
                "Demand has run %s the forecast up to %s",
                direction,
                latest.forecast_date,
            )
    return warehouse.read(FORECAST_TRACKING)


def run_backtest(warehouse: Warehouse, days: int = backtest.HOLDOUT_DAYS) -> Row:
    """Backtest the published model spec on the last ``days`` days and return the error metrics.

    Intermediate results are stored for inspection. A separate evaluation model is fitted, so the
    published model is unchanged.
    """
    totals = warehouse.read(tables.DAILY_TOTALS)
    config = warehouse.replace(EVAL_CONFIG, backtest.holdout_config(totals, days))
    fitted = _fit_published_design(warehouse, publish_eval_training_view(warehouse))
    model = warehouse.replace(EVAL_MODEL, fitted)
    predictions = warehouse.replace(
        EVAL_PREDICTIONS, backtest.point_predictions(model, days)
    )
    actuals = backtest.holdout_actuals(totals, config)
    comparison = warehouse.replace(
        EVAL_DAILY, backtest.compare_predictions(actuals, predictions)
    )
    metrics = warehouse.replace(
        EVAL_METRICS, backtest.forecast_errors(comparison)
    ).first()
    log.info("Backtest over %d days: MAE %s, RMSE %s, MAPE %s%%", *metrics)
    return metrics


def publish_eval_training_view(warehouse: Warehouse) -> DataFrame:
    """Publish a view of the training series that ends before the stored holdout period."""
    return warehouse.publish_view(
        tables.EVAL_TRAINING_VIEW,
        TRAINING_SERIES_QUERY + " AND target_date < (SELECT test_start FROM {config})",
        totals=tables.DAILY_TOTALS,
        config=EVAL_CONFIG,
    )


def forecast_boroughs(
    warehouse: Warehouse, requests: DataFrame, min_days: int = 14
) -> DataFrame:
    """Fit and store a simple trend-and-weekday model per borough, and return the forecasts.

    Boroughs with fewer than ``min_days`` observed days, or no data for some weekday, are skipped.
    """
    counts = daily_counts(requests, ["borough"])
    fitted = forecast.forecast_fit(
        counts, "day", "requests_count", ["borough"], forecast.PLAIN_TREND_SPEC
    )
    eligible = fitted.filter(f"observed_days >= {min_days} AND size(weekdays) = 7")
    models = warehouse.replace(BOROUGH_TREND_MODELS, eligible)
    predictions = forecast.dated_forecast(models, keys=["observed_days", "borough"])
    return predictions.select(*predictions.columns[1:], "observed_days")


def run_rolling_backtest(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Run a rolling-origin backtest per borough, store errors by horizon and return the trials."""
    trials = backtest.rolling_origin_backtest(
        daily_counts(requests, ["borough"]), ["borough"]
    )
    stored_trials = warehouse.replace(ROLLING_TRIALS, trials.drop("design_name"))
    warehouse.replace(ROLLING_ERRORS, backtest.errors_by_horizon(stored_trials))
    return stored_trials


def run_calibrated_forecast(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Overwrite and return each borough's forecast, with bounds calibrated on its past errors."""
    keys = ["borough"]
    counts = daily_counts(requests, keys)
    models = forecast.forecast_fit(counts, "day", "requests_count", keys)
    trials = backtest.rolling_origin_backtest(counts, keys)
    calibrated = backtest.calibrate_bounds(
        forecast.dated_forecast(models, keys=keys), trials, keys
    )
    return warehouse.replace(CALIBRATED_FORECASTS, calibrated)


def run_reconciled_forecast(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Overwrite and return reconciled forecasts at the city, borough and complaint type levels."""
    counts = daily_counts(requests, ["borough", "complaint_type"])
    return warehouse.replace(
        RECONCILED_FORECASTS, segments.reconciled_forecasts(counts)
    )


def train_next_day_model(
    warehouse: Warehouse, requests: DataFrame, days: int = backtest.HOLDOUT_DAYS
) -> DataFrame:
    """Train and store the next-day agency volume model, and return its holdout predictions."""
    counts = daily_counts(requests, ["agency"])
    span = date_span(counts)
    in_holdout = col("day") > date_sub(span.last, days)
    eligible_counts = counts.join(
        counts.filter(~in_holdout).select("agency"), "agency", "left_semi"
    )
    features = materialize(
        next_day.lag_features(
            fill_calendar(eligible_counts, ["agency"], span), ["agency"]
        )
    )
    model = warehouse.replace(
        NEXT_DAY_MODEL, next_day.fit_next_day(features.filter(~in_holdout))
    )
    predictions = next_day.predict_next_day(
        features.filter(in_holdout), model, ["agency"]
    )
    holdout = warehouse.replace(NEXT_DAY_HOLDOUT, predictions)
    metrics = backtest.forecast_errors(holdout).first()
    log.info(
        "Next-day model on the holdout: MAE %s, RMSE %s", metrics.mae, metrics.rmse
    )
    return holdout


def run_yearly_outlook(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Store a seasonal model per complaint type; overwrite and return the 12-month outlook."""
    keys = ["complaint_type"]
    fitted = seasons.fit_seasonal_models(daily_counts(requests, keys), keys)
    models = warehouse.replace(SEASON_MODELS, fitted)
    return warehouse.replace(YEARLY_OUTLOOK, seasons.monthly_outlook(models, keys))


def select_models(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Promote better model specs for the city and each borough, and return the decisions.

    Every series is then refitted and forecast with its selected spec. The citywide spec also
    applies to all later runs of ``run_forecast`` and ``run_backtest``.
    """
    keys = ["level", "borough"]
    counts = materialize(
        daily_counts(requests, ["borough"])
        .groupingSets([["day", "borough"], ["day"]], "day", "borough")
        .agg(
            expr("if(grouping(borough) = 1, 'city', 'borough') AS level"),
            F.sum("requests_count").alias("requests_count"),
        )
    )
    decisions = warehouse.replace(
        DESIGN_SELECTION,
        selection.select_model_specs(counts, keys, warehouse.read(ACTIVE_DESIGNS)),
    )
    warehouse.merge(ACTIVE_DESIGNS, decisions, keys)
    models = warehouse.replace(
        SELECTED_MODELS, selection.fit_selected(counts, keys, decisions)
    )
    warehouse.replace(SELECTED_FORECASTS, forecast.dated_forecast(models, keys=keys))
    return decisions
