"""Request volume forecasts and backtests of their accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from civitally.models import backtest as holdout
from civitally.models import forecast, segments
from civitally.operators import changes, marts
from civitally.operators.requests import filter_keyed
from civitally.operators.series import daily_counts
from civitally.plans import forecasting
from civitally.plans.rebuilds import rebuild_totals
from civitally.queries.sql_terms import ARRIVALS, HISTORY, totals_mart
from civitally.sources.dataset import read_arrivals, read_requests
from civitally.storage import tables
from civitally.storage.scratch import materialize
from civitally.storage.warehouse import Warehouse

_TOTALS = f"{HISTORY}, totals AS ({totals_mart('FROM history')})"


def _build_production_forecast_sql(totals_relation: str, horizon_days: int) -> str:
    """Build SQL for the production model's ``forecast`` and bounds for each future ``day``."""
    return f"""
    WITH points AS (
        SELECT target_date, target_date - DATE '2000-01-01' AS t, total_requests AS y, dow_iso,
            t - avg(t) OVER weekday AS dt, y - avg(y) OVER weekday AS dy,
            row_number() OVER (ORDER BY target_date DESC) <= 56 AS recent
        FROM {totals_relation} WINDOW weekday AS (PARTITION BY dow_iso)),
    line AS (
        SELECT nullif(sum(dt * dt), 0) AS sxx, coalesce(sum(dt * dy) / sxx, 0) AS slope
        FROM points),
    fit AS (
        SELECT sxx, slope, max(target_date) AS origin,
            avg(dy - slope * dt) FILTER (recent) AS shift,
            sum((dy - slope * dt) ** 2)
                / nullif(count(*) - count(DISTINCT dow_iso) - (sxx IS NOT NULL)::INT, 0) AS noise,
            avg(t) AS all_t, avg(y) AS all_y, avg(y) FILTER (recent) AS all_recent
        FROM points, line GROUP BY sxx, slope),
    weekdays AS (
        SELECT dow_iso, count(*) AS n, avg(t) AS t, avg(y) AS y,
            avg(y) FILTER (recent) AS own_recent
        FROM points GROUP BY dow_iso),
    ahead AS (
        SELECT *, origin + step::INT AS day, 1.9 ** ceil(step / 14) AS drift
        FROM fit, range(1, {horizon_days + 1}) r(step)),
    predicted AS (
        SELECT day, step, all_recent, day - DATE '2000-01-01' - coalesce(t, all_t) AS dt,
            if(own_recent IS NULL, all_recent,
                least(greatest(y + slope * dt + shift, own_recent / drift), own_recent * drift))
                AS level,
            1.959964 * sqrt(noise * (1 + 1 / coalesce(n, 1) + coalesce(dt * dt / sxx, 0))) AS margin
        FROM ahead LEFT JOIN weekdays ON dow_iso = isodow(day)),
    scaled AS (
        SELECT *, avg(level) FILTER (step <= 14) OVER () AS soon,
            level * least(greatest(soon, all_recent / 1.9), all_recent * 1.9) / soon AS forecast
        FROM predicted)
    SELECT day, forecast, if(margin > forecast, 0, forecast - margin) AS lower_bound,
        forecast + margin AS upper_bound
    FROM scaled"""


def _materialize_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(marts.daily_totals(read_requests(spark, data_dir)))


def _build_warehouse_with_totals(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    rebuild_totals(warehouse, read_requests(spark, data_dir))
    return warehouse


def forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the production model to daily totals and return one row of parameters per weekday."""
    return forecast.fit_totals(_materialize_daily_totals(spark, data_dir)).selectExpr(
        "last_date",
        "observed_days",
        "slope",
        "level_shift",
        "variance",
        "inline(weekdays)",
    )


def forecast_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's raw 14-day output: timestamp, forecast and 95% bounds."""
    return forecast.forecast_predict(
        forecast.fit_totals(_materialize_daily_totals(spark, data_dir))
    )


FORECAST_PREDICT_SQL = f"""
    WITH {_TOTALS}
    SELECT day::TIMESTAMP AS ts, * EXCLUDE (day) FROM ({_build_production_forecast_sql("totals", 14)})"""


def forecast_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14-day forecast in the published schema without writing to the warehouse."""
    return forecast.forecast_results(
        forecast.fit_totals(_materialize_daily_totals(spark, data_dir))
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then write and return its 14-day forecast of daily requests."""
    return forecasting.run_forecast(_build_warehouse_with_totals(spark, data_dir))


def forecast_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series: all observed daily totals followed by the stored forecast."""
    warehouse = _build_warehouse_with_totals(spark, data_dir)
    results = forecasting.run_forecast(warehouse)
    return forecast.forecast_chart_series(warehouse.read(tables.DAILY_TOTALS), results)


FORECAST_CHART_SERIES_SQL = f"""
    WITH {_TOTALS}
    SELECT target_date AS date, 'actual' AS kind, total_requests AS actual_requests FROM totals
    UNION ALL BY NAME
    SELECT day AS date, 'forecast' AS kind, forecast AS predicted_requests, lower_bound, upper_bound
    FROM ({_build_production_forecast_sql("totals", 14)})
    ORDER BY date"""


def forecast_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast made at the end of the history with actuals from later deliveries.

    Deliveries include updates to existing requests, so both the history and the deliveries are
    deduplicated by ``unique_key``. Rows without a key are excluded.
    """
    warehouse = Warehouse.scratch(spark)
    history = read_requests(spark, data_dir)
    deduped_history = materialize(
        filter_keyed(history)
        .groupBy("unique_key")
        .agg(F.min("created_date").alias("created_date"))
    )
    rebuild_totals(warehouse, deduped_history)
    forecasting.run_forecast(warehouse)
    inserts = changes.new_requests(read_arrivals(spark, data_dir), deduped_history)
    rebuild_totals(
        warehouse, deduped_history.unionByName(inserts.select(deduped_history.columns))
    )
    return forecasting.check_forecast(warehouse)


FORECAST_TRACKING_SQL = f"""
    WITH {HISTORY}, {ARRIVALS},
    known AS (
        SELECT min(created_date) AS created_date FROM history
        WHERE unique_key IS NOT NULL GROUP BY unique_key),
    totals AS ({totals_mart("FROM known")}),
    delivered AS (
        FROM keyed ANTI JOIN history USING (unique_key) WHERE created_at IS NOT NULL
        QUALIFY turn = min(turn) OVER (PARTITION BY unique_key)),
    actuals AS (SELECT created_date AS day, count(*) AS actual FROM delivered GROUP BY 1)
    SELECT day AS forecast_date, actual AS actual_requests, forecast AS predicted_requests,
        lower_bound, upper_bound, actual < lower_bound OR actual > upper_bound AS is_outside_band,
        sum(actual - forecast) OVER so_far / nullif(avg(abs(actual - forecast)) OVER so_far, 0)
            AS tracking_signal
    FROM ({_build_production_forecast_sql("totals", 14)}) JOIN actuals USING (day)
    WINDOW so_far AS (ORDER BY day)"""


def holdout_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-row config that defines the last 60 days as the backtest holdout."""
    return holdout.holdout_config(marts.daily_totals(read_requests(spark, data_dir)))


HOLDOUT_CONFIG_SQL = f"""
    WITH {HISTORY}
    SELECT last_day AS max_date, last_day - 59 AS test_start, last_day AS test_end,
        60 AS test_horizon_days
    FROM span"""


def train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training series for dates before the holdout period."""
    totals = _materialize_daily_totals(spark, data_dir)
    return marts.training_series(
        holdout.train_split(totals, holdout.holdout_config(totals))
    )


_BEFORE_HOLDOUT = "(FROM totals, span WHERE target_date < last_day - 59)"

TRAIN_SPLIT_SQL = f"""
    WITH {_TOTALS}
    SELECT target_date::TIMESTAMP AS target_ts, total_requests::DOUBLE AS total_requests
    FROM {_BEFORE_HOLDOUT}"""


def holdout_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed daily totals for the holdout period."""
    totals = _materialize_daily_totals(spark, data_dir)
    return holdout.holdout_actuals(totals, holdout.holdout_config(totals))


HOLDOUT_ACTUALS_SQL = f"""
    WITH {_TOTALS}
    SELECT target_date AS date, total_requests AS actual_requests FROM totals, span
    WHERE target_date >= last_day - 59"""


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 60 daily predictions from a model trained only on data before the holdout."""
    return holdout.holdout_predictions(_materialize_daily_totals(spark, data_dir))


HOLDOUT_PREDICTIONS_SQL = f"""
    WITH {_TOTALS}
    SELECT day AS date, forecast AS predicted_requests
    FROM ({_build_production_forecast_sql(_BEFORE_HOLDOUT, 60)})"""


def holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the holdout actuals to their predictions by date."""
    return holdout.backtest(_materialize_daily_totals(spark, data_dir))


HOLDOUT_COMPARISON_SQL = f"""
    FROM ({HOLDOUT_ACTUALS_SQL}) LEFT JOIN ({HOLDOUT_PREDICTIONS_SQL}) USING (date)"""


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE over the holdout without writing to the warehouse."""
    return holdout.forecast_errors(holdout_comparison(spark, data_dir))


_ERROR_METRICS = """count(predicted_requests) AS n_days,
    avg(abs(predicted_requests - actual_requests)) AS mae,
    sqrt(avg((predicted_requests - actual_requests) ** 2)) AS rmse,
    100 * avg(abs(predicted_requests - actual_requests) / nullif(actual_requests, 0))
        AS mape_percent"""

FORECAST_ERRORS_SQL = f"SELECT {_ERROR_METRICS} FROM ({HOLDOUT_COMPARISON_SQL})"


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest job and return the single row of error metrics it writes."""
    warehouse = _build_warehouse_with_totals(spark, data_dir)
    forecasting.run_backtest(warehouse)
    return warehouse.read(forecasting.EVAL_METRICS)


BACKTEST_SQL = FORECAST_ERRORS_SQL


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest job and return its daily comparison with overall metrics on each row."""
    warehouse = _build_warehouse_with_totals(spark, data_dir)
    forecasting.run_backtest(warehouse)
    daily_eval = warehouse.read(forecasting.EVAL_DAILY)
    metrics = warehouse.read(forecasting.EVAL_METRICS).select(struct("*")).scalar()
    return daily_eval.withColumn("scores", metrics).select(
        *daily_eval.columns, "scores.*"
    )


FORECAST_BACKTEST_SQL = f"FROM ({HOLDOUT_COMPARISON_SQL}), ({FORECAST_ERRORS_SQL})"


def weekday_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days per borough by regression on trend and weekday, with intervals."""
    return forecasting.forecast_boroughs(
        Warehouse.scratch(spark), read_requests(spark, data_dir)
    )


WEEKDAY_TREND_FORECAST_SQL = f"""
    WITH {HISTORY},
    counts AS (
        SELECT [clean_borough] AS series, created_date AS day, isodow(created_date) AS dow,
            created_date - DATE '2000-01-01' AS t, count(*) AS y
        FROM dated GROUP BY ALL),
    weekdays AS (
        SELECT series, dow, count(*) AS n, avg(t) AS mean_t, avg(y) AS mean_y FROM counts
        GROUP BY ALL),
    fits AS (
        SELECT series, count(*) AS observed_days, max(day) AS origin,
            sum((t - mean_t) ** 2) AS sxx, sum((t - mean_t) * (y - mean_y)) / sxx AS slope,
            greatest(sum((y - mean_y) ** 2) - slope * slope * sxx, 0) / (observed_days - 8) AS noise
        FROM counts JOIN weekdays USING (series, dow) GROUP BY series
        HAVING count(*) >= 14 AND count(DISTINCT dow) = 7),
    predicted AS (
        SELECT *, day - DATE '2000-01-01' - mean_t AS dt, mean_y + slope * dt AS fitted,
            1.959964 * sqrt(noise * (1 + 1 / n + dt * dt / sxx)) AS margin
        FROM (SELECT *, origin + step::INT AS day, isodow(day) AS dow
              FROM fits, range(1, 15) r(step))
        JOIN weekdays USING (series, dow))
    SELECT series[1] AS borough, day AS forecast_date, fitted AS predicted_requests,
        fitted - margin AS lower_bound, fitted + margin AS upper_bound, observed_days
    FROM predicted"""


def smoothed_segment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days per borough and complaint type using seasonal exponential smoothing."""
    keys = ["borough", "complaint_type"]
    return segments.smoothed_forecast(
        daily_counts(read_requests(spark, data_dir), keys), keys
    )


SMOOTHED_SEGMENT_FORECAST_SQL = f"""
    WITH {HISTORY},
    counts AS (
        SELECT [clean_borough, complaint_type] AS series, created_date AS day, count(*) AS n
        FROM dated GROUP BY ALL),
    inputs AS (
        SELECT series, list([isodow(day), coalesce(n, 0)]::DOUBLE[] ORDER BY day) AS days
        FROM (SELECT DISTINCT series FROM counts) CROSS JOIN (SELECT DISTINCT day FROM counts)
        LEFT JOIN counts USING (series, day) GROUP BY series),
    smoothed AS (
        SELECT series, list_reduce(days,
            lambda s, d: [s[i] + if(i = 8 OR i = d[1], 0.2 * (d[2] - s[8] - s[d[1]::INT]), 0)
                          FOR i IN range(1, 9)],
            [0, 0, 0, 0, 0, 0, 0, 0]::DOUBLE[]) AS state
        FROM inputs)
    SELECT series[1] AS borough, series[2] AS complaint_type, last_day + step::INT AS forecast_date,
        round(greatest(state[8] + state[isodow(forecast_date)], 0), 4) AS predicted_requests
    FROM smoothed, span, range(1, 15) r(step)"""


def robust_weekday_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each agency's daily volume into a baseline and a residual that exposes spikes."""
    counts = daily_counts(read_requests(spark, data_dir), ["agency"])
    return segments.median_polish(counts, ["agency"]).filter("agency IS NOT NULL")


_MEDIAN_POLISH_STEPS = ", ".join(
    f"""polish_{step + 1} AS (
        SELECT * REPLACE (
            residual - median(residual) OVER (PARTITION BY agency, {partition_expr}) AS residual)
        FROM polish_{step})"""
    for step, partition_expr in enumerate(
        ["date_trunc('week', day)", "isodow(day)"] * 6
    )
)

ROBUST_WEEKDAY_DECOMPOSITION_SQL = f"""
    WITH {HISTORY},
    days AS (FROM calendar QUALIFY count(*) OVER (PARTITION BY date_trunc('week', day)) = 7),
    polish_0 AS (
        SELECT a.agency, day, count(created_at) AS n, n::DOUBLE AS residual
        FROM (SELECT DISTINCT agency FROM dated WHERE agency IS NOT NULL) a CROSS JOIN days
        LEFT JOIN dated d ON d.agency = a.agency AND created_date = day GROUP BY 1, 2),
    {_MEDIAN_POLISH_STEPS}
    SELECT agency, day AS metric_date, n AS requests_count, n - residual AS usual_requests, residual
    FROM polish_12"""


def seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors per complaint type for the weekly seasonal naive baseline."""
    keys = ["complaint_type"]
    return holdout.seasonal_naive_backtest(
        daily_counts(read_requests(spark, data_dir), keys), keys
    )


SEASONAL_NAIVE_BACKTEST_SQL = f"""
    WITH {HISTORY},
    days AS (
        SELECT day, (SELECT max(created_date) FROM dated
            WHERE created_date < last_day - 59 AND isodow(created_date) = isodow(day)) AS repeated
        FROM (SELECT last_day, last_day - back::INT AS day FROM span, range(60) r(back))),
    comparison AS (
        SELECT complaint_type, count(*) FILTER (created_date = day) AS actual_requests,
            sum((created_date = repeated)::INT)::BIGINT AS predicted_requests
        FROM dated, days GROUP BY complaint_type, day)
    SELECT complaint_type, {_ERROR_METRICS} FROM comparison GROUP BY complaint_type"""


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's forecasts with actuals, using rolling origins two weeks apart."""
    requests = read_requests(spark, data_dir)
    return forecasting.run_rolling_backtest(Warehouse.scratch(spark), requests)


def calibrated_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days per borough, with bounds calibrated to cover 95% of its past errors."""
    requests = read_requests(spark, data_dir)
    return forecasting.run_calibrated_forecast(Warehouse.scratch(spark), requests)


def calendar_feature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each agency's last 60 days one day ahead, using lag and calendar features."""
    requests = read_requests(spark, data_dir)
    return forecasting.train_next_day_model(Warehouse.scratch(spark), requests)


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 14-day forecasts reconciled across the city, borough and complaint type levels."""
    requests = read_requests(spark, data_dir)
    return forecasting.run_reconciled_forecast(Warehouse.scratch(spark), requests)


def yearly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 12 months of volume per complaint type, for seasonal staff planning."""
    return forecasting.run_yearly_outlook(
        Warehouse.scratch(spark), read_requests(spark, data_dir)
    )


def forecast_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model for the city and each borough, and report whether it is promoted."""
    requests = read_requests(spark, data_dir)
    return forecasting.select_models(Warehouse.scratch(spark), requests)
