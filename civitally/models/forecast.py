"""Daily least-squares forecasts with one intercept per weekday and a shared linear trend.

The fit needs only per-weekday sums, so one aggregation fits any number of series. See
Hyndman and Athanasopoulos, *Forecasting: Principles and Practice*, on time-series regression.
Missing days are excluded from the fit rather than zero-filled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from civitally.functions.times import midnight, run_timestamp
from civitally.operators.marts import sort_chronologically, training_series

FORECAST_DAYS = 14

# An anchored forecast is clamped to within this factor of its weekday's recent mean, compounded
# every 14 days. The mean of the first 14 days is likewise clamped around the overall recent mean.
_MAX_DRIFT = 1.9


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for one variant of the forecast model.

    Attributes:
        trend: Whether to fit a slope.
        history_weeks: Fit on only the latest N observations of each weekday.
        recent_weeks: Anchor the forecast to the series' latest 7 * N observed days: shift it by
            their mean residual and clamp it to a range around their mean. This captures
            seasonality and level shifts that a linear trend over the full history misses.
    """

    name: str
    trend: bool = True
    history_weeks: int | None = None
    recent_weeks: int | None = None

    def column(self) -> Column:
        """Return the spec as a struct literal, so that different rows can use different specs."""
        return expr(
            f"named_struct('name', '{self.name}', 'trend', {self.trend}, "
            f"'history_weeks', int({self.history_weeks or 'null'}), "
            f"'recent_weeks', int({self.recent_weeks or 'null'}))"
        )


PLAIN_TREND_SPEC = ModelSpec("plain_trend")
PRODUCTION_SPEC = ModelSpec("anchored_trend", recent_weeks=8)


def _weekday_sum_sql(term: str) -> str:
    """Build SQL that sums ``term`` over a series' weekdays ``w`` in a deterministic order."""
    return f"aggregate(weekdays, 0D, (total, w) -> total + coalesce({term}, 0))"


def forecast_fit(
    series: DataFrame,
    time_column: str,
    target_column: str,
    keys: Sequence[str] = (),
    design: ModelSpec | Column = PRODUCTION_SPEC,
) -> DataFrame:
    """Fit one model row per series. Each series must have at most one row per day.

    ``design`` may be a column built by ``ModelSpec.column`` that is constant within each series.
    """
    observations = series.select(
        *keys,
        (design.column() if isinstance(design, ModelSpec) else design).alias(
            "settings"
        ),
        expr(f"weekday(date({time_column})) AS weekday"),
        expr(f"unix_date(date({time_column})) AS t"),
        expr(f"double({target_column}) AS y"),
    ).dropna(subset=["t", "y"])
    weekday_window = Window.partitionBy(*keys, "settings", "weekday").orderBy(desc("t"))
    series_window = Window.partitionBy(*keys, "settings").orderBy(desc("t"))
    recent = "FILTER (WHERE days_back <= 7 * settings.recent_weeks)"
    weekday_sums = f"""named_struct(
        'weekday', weekday, 'n', double(count(*)), 'mean_t', avg(t), 'mean_y', avg(y),
        'sxx', regr_sxx(y, t), 'sxy', regr_sxy(y, t), 'syy', regr_syy(y, t),
        'recent_n', count(*) {recent}, 'recent_t', avg(t) {recent}, 'recent_y', avg(y) {recent})"""
    sums = (
        observations.withColumn("days_back", row_number().over(series_window))
        .withColumn("age", row_number().over(weekday_window))
        .filter("settings.history_weeks IS NULL OR age <= settings.history_weeks")
        .groupBy(*keys, "settings", "weekday")
        .agg(expr(weekday_sums).alias("sums"), F.max("t").alias("last_t"))
        .groupBy(*keys, "settings")
        .agg(
            expr("sort_array(collect_list(sums)) AS weekdays"),
            expr("date_from_unix_date(max(last_t)) AS last_date"),
        )
    )
    return models_from_sums(sums, keys)


def models_from_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build model rows from ``settings``, ``last_date`` and the regression sums in ``weekdays``."""
    recent_residual = "w.recent_y - w.mean_y - slope * (w.recent_t - w.mean_t)"
    level_shift = f"try_divide({_weekday_sum_sql(f'w.recent_n * ({recent_residual})')}, recent_days)"
    squared_residuals = f"greatest({_weekday_sum_sql('w.syy - slope * w.sxy')}, 0)"
    degrees_of_freedom = "observed_days - size(weekdays) - int(sxx IS NOT NULL)"
    return (
        sums.selectExpr(
            "*",
            f"bigint({_weekday_sum_sql('w.n')}) AS observed_days",
            f"{_weekday_sum_sql('w.recent_n')} AS recent_days",
        )
        .withColumn(
            "sxx",
            expr(f"if(settings.trend, nullif({_weekday_sum_sql('w.sxx')}, 0), null)"),
        )
        .withColumn("slope", expr(f"coalesce({_weekday_sum_sql('w.sxy')} / sxx, 0)"))
        .selectExpr(
            *keys,
            "settings.name AS design_name",
            "last_date",
            "observed_days",
            "weekdays",
            "slope",
            "sxx",
            f"coalesce({level_shift}, 0) AS level_shift",
            f"try_divide({squared_residuals}, {degrees_of_freedom}) AS variance",
            f"{_weekday_sum_sql('w.n * w.mean_t')} / observed_days AS mean_t",
            f"{_weekday_sum_sql('w.n * w.mean_y')} / observed_days AS mean_y",
            f"try_divide({_weekday_sum_sql('w.recent_n * w.recent_y')}, recent_days) AS recent_y",
        )
    )


def forecast_predict(
    model: DataFrame,
    periods: int = FORECAST_DAYS,
    keys: Sequence[str] = (),
    level: float = 0.95,
) -> DataFrame:
    """Return ``ts``, ``forecast`` and prediction bounds for the days after each series' last date.

    An unseen weekday falls back to the series' overall means. In an anchored model, a weekday with
    no recent observations falls back to the recent mean. The bounds are null if the fit has no
    residual degrees of freedom. ``keys`` are the model columns to pass through.
    """
    # Round to six decimals to match statistical tables.
    z = round(NormalDist().inv_cdf((1 + level) / 2), 6)
    days = f"""transform(sequence(1, {max(periods, 14)}), step -> named_struct('step', step,
        'own', get(filter(weekdays, w -> w.weekday = weekday(last_date + step)), 0)))"""
    centred_t = "(unix_date(last_date) + d.step - coalesce(d.own.mean_t, mean_t))"
    linear_forecast = (
        f"coalesce(d.own.mean_y, mean_y) + slope * {centred_t} + level_shift"
    )
    clamped = _clamp_sql(
        linear_forecast, "d.own.recent_y", f"pow({_MAX_DRIFT}, ceil(d.step / 14))"
    )
    leverage = (
        f"1 / coalesce(d.own.n, 1) + coalesce({centred_t} / sxx * {centred_t}, 0)"
    )
    forecast_path = f"""transform({days}, d -> named_struct('step', d.step,
        'unscaled', coalesce(if(d.own.recent_y IS NULL, recent_y, NULL), {clamped}),
        'margin', {z}D * sqrt(variance * (1 + {leverage}))))"""
    scale = f"""aggregate(slice(path.unscaled, 1, 14), 0D, (total, y) -> total + y, total ->
        coalesce(try_divide({_clamp_sql("total", "14 * recent_y", f"{_MAX_DRIFT}D")}, total), 1))"""
    return (
        model.selectExpr("*", f"{forecast_path} AS path")
        .selectExpr("*", f"{scale} AS scale")
        .selectExpr("*", f"inline(slice(path, 1, {periods}))")
        .withColumn("ts", midnight(expr("last_date + step")))
        .withColumn("forecast", expr("unscaled * scale"))
        .selectExpr(
            *keys,
            "ts",
            "forecast",
            "if(recent_y IS NOT NULL AND margin > forecast, 0, forecast - margin) AS lower_bound",
            "forecast + margin AS upper_bound",
        )
    )


def _clamp_sql(value: str, anchor: str, factor: str) -> str:
    """Build SQL that clamps ``value`` to within a factor of ``anchor``, if that is not null."""
    return f"least(greatest({value}, {anchor} / {factor}), {anchor} * {factor})"


def dated_forecast(
    model: DataFrame, periods: int = FORECAST_DAYS, keys: Sequence[str] = ()
) -> DataFrame:
    """A model's forecast as ``forecast_date``, ``predicted_requests`` and 95% bounds."""
    return forecast_predict(model, periods, keys).selectExpr(
        *keys,
        "date(ts) AS forecast_date",
        "forecast AS predicted_requests",
        "lower_bound",
        "upper_bound",
    )


def fit_totals(totals: DataFrame) -> DataFrame:
    """Fit the production model on the daily totals."""
    return forecast_fit(training_series(totals), "target_ts", "total_requests")


def forecast_results(
    model: DataFrame,
    periods: int = FORECAST_DAYS,
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """Return the forecast to publish, with the run timestamp in ``generated_at``."""
    return dated_forecast(model, periods).withColumn(
        "generated_at", run_timestamp(generated_at)
    )


def forecast_chart_series(totals: DataFrame, results: DataFrame) -> DataFrame:
    """Union the observed totals with the forecast and its bounds, sorted by date for charting."""
    actuals = totals.selectExpr(
        "target_date AS date", "'actual' AS kind", "total_requests AS actual_requests"
    )
    forecast = results.selectExpr(
        "forecast_date AS date",
        "'forecast' AS kind",
        "predicted_requests",
        "lower_bound",
        "upper_bound",
    )
    return sort_chronologically(
        actuals.unionByName(forecast, allowMissingColumns=True), "date"
    )
