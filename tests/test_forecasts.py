"""Tests for forecast models on synthetic series, and for their accuracy on the input dataset."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, explode

from civitally.models import backtest, forecast, next_day, seasons, segments, selection
from civitally.models.refits import rolling_fits
from civitally.operators.series import date_span
from civitally.plans import forecasting, rebuilds
from civitally.queries import forecasts
from civitally.queries.sql_terms import HISTORY
from civitally.storage import tables
from tests.comparison import collect_sorted_rows, run_sql
from tests.sample_data import at, make_df, make_raw_row, make_requests_df

MONDAY = dt.date(2024, 1, 1)


def day(number):
    return MONDAY + dt.timedelta(days=number)


def noise_free_count(number):
    return 100 + 2 * number + 10 * (number % 7 + 1)


def make_daily_totals_df(spark, counts):
    rows = [(day(n), count) for n, count in counts.items()]
    return make_df(spark, rows, tables.DAILY_TOTALS.schema)


def make_counts_df(spark, series):
    rows = [
        (name, day(n), count)
        for name, counts in series.items()
        for n, count in counts.items()
    ]
    return make_df(spark, rows, "name string, day date, requests_count bigint")


def get_daily_counts(data, *keys):
    """Return the input dataset's request counts per key and day as a pandas DataFrame."""
    columns = ", ".join(
        [f"coalesce({key}, '<null>')" for key in keys] + ["created_date"]
    )
    rows = run_sql(
        f"WITH {HISTORY} SELECT {columns}, count(*) FROM dated GROUP BY ALL", data
    )
    return pd.DataFrame(rows, columns=[*keys, "day", "n"]).sort_values("day")


def test_forecast_extrapolates_noise_free_series_exactly(spark):
    totals_df = make_daily_totals_df(
        spark, {n: noise_free_count(n) for n in range(140)}
    )
    results_df = forecast.forecast_results(
        forecast.fit_totals(totals_df), generated_at=at("2024-05-20")
    )
    for n, (date, *values, generated_at) in zip(
        range(140, 154), collect_sorted_rows(results_df), strict=True
    ):
        assert (date, generated_at) == (day(n), at("2024-05-20"))
        assert values == pytest.approx([noise_free_count(n)] * 3, abs=1e-3)
    metrics = backtest.forecast_errors(backtest.backtest(totals_df)).first()
    assert list(metrics) == pytest.approx([60, 0, 0, 0], abs=1e-6)


def test_plain_trend_model_matches_ordinary_least_squares(spark):
    rng = random.Random(8)
    counts = {n: noise_free_count(n) + rng.randrange(40) for n in range(90) if n % 5}

    def build_design_matrix(day_offsets):
        return np.array([[n, *np.eye(7)[n % 7]] for n in day_offsets])

    x_train = build_design_matrix(counts)
    x_future = build_design_matrix(range(90, 104))
    coefficients, (rss,), *_ = np.linalg.lstsq(x_train, list(counts.values()))
    leverage = np.einsum(
        "ij,jk,ik->i", x_future, np.linalg.inv(x_train.T @ x_train), x_future
    )
    margin = 1.959964 * np.sqrt(rss / (len(counts) - 8) * (1 + leverage))
    model = forecast.forecast_fit(
        make_daily_totals_df(spark, counts),
        "target_date",
        "total_requests",
        design=forecast.PLAIN_TREND_SPEC,
    )
    predictions = np.array(
        [row[1:] for row in collect_sorted_rows(forecast.forecast_predict(model))]
    )
    assert predictions == pytest.approx(
        (x_future @ coefficients)[:, None] + np.outer(margin, [0, -1, 1])
    )


def test_forecasts_stay_near_recent_mean_for_edge_case_series(spark):
    series = {
        "one day": {0: 5},
        "three days": {0: 1, 1: 100, 2: 1},
        "mondays": {7 * n: 10 + n % 3 for n in range(20)},
        "collapse": {n: 1000 + 300 * (n % 7) if n < 200 else 1 for n in range(260)},
        "surge": {n: 1 if n < 200 else 1000 for n in range(260)},
        "weekends stop": {
            n: 1000 if n < 140 else 10 for n in range(252) if n < 140 or n % 7 < 5
        },
        "one busy saturday": {n: 10 for n in range(252) if n % 7 < 5} | {243: 5000},
        "falling": {n: 200 - 2 * n for n in range(100)},
    }
    models = forecast.forecast_fit(
        make_counts_df(spark, series), "day", "requests_count", ["name"]
    )
    forecast_pdf = forecast.dated_forecast(models, keys=["name"]).toPandas()
    for name, counts in series.items():
        series_pdf = forecast_pdf[forecast_pdf.name == name]
        recent_mean = np.mean(list(counts.values())[-56:])
        assert len(series_pdf) == 14
        assert (
            recent_mean / 2 <= series_pdf.predicted_requests.mean() <= recent_mean * 2
        )
        if len(counts) >= 14:
            assert series_pdf.predicted_requests.between(
                series_pdf.lower_bound, series_pdf.upper_bound
            ).all()
            assert (series_pdf.lower_bound >= 0).all()


def test_gap_before_holdout_yields_trailing_null_predictions(spark):
    totals_df = make_daily_totals_df(
        spark, {n: noise_free_count(n) for n in range(140) if n not in (78, 79)}
    )
    null_predictions_df = backtest.backtest(totals_df).where(
        "predicted_requests IS NULL"
    )
    assert collect_sorted_rows(null_predictions_df, "date") == [
        (day(138),),
        (day(139),),
    ]


def test_zero_actuals_are_excluded_from_mape_only(spark):
    pairs = [(100, 110.0), (200, 180.0), (0, 6.0), (50, None)]
    comparison_df = make_df(
        spark, pairs, "actual_requests bigint, predicted_requests double"
    )
    metrics = backtest.forecast_errors(comparison_df).first()
    assert list(metrics) == pytest.approx([3, 12, 13.366625, 10])


def test_backtest_job_trains_without_holdout_and_preserves_published_model(
    spark, warehouse
):
    counts = {n: noise_free_count(n) if n < 80 else 5 for n in range(140)}
    warehouse.replace(tables.DAILY_TOTALS, make_daily_totals_df(spark, counts))
    forecasting.run_forecast(warehouse)
    published_model = warehouse.read(forecasting.DEMAND_MODEL).collect()
    assert forecasting.run_backtest(warehouse).n_days == 60
    assert collect_sorted_rows(warehouse.read(forecasting.EVAL_CONFIG)) == [
        (day(139), day(80), day(139), 60)
    ]
    assert warehouse.read_view(tables.EVAL_TRAINING_VIEW).count() == 80
    predictions = [
        row[1]
        for row in collect_sorted_rows(warehouse.read(forecasting.EVAL_PREDICTIONS))
    ]
    assert predictions == pytest.approx([noise_free_count(n) for n in range(80, 140)])
    assert warehouse.read(forecasting.DEMAND_MODEL).collect() == published_model


def test_rolling_origin_backtest_does_not_leak_future_data(spark):
    steady_counts = {n: noise_free_count(n) + n % 3 for n in range(150) if n != 121}
    series = {
        "steady": steady_counts,
        None: steady_counts | {n: 9000 for n in range(122, 150)},
    }
    backtest_df = backtest.rolling_origin_backtest(
        make_counts_df(spark, series), ["name"]
    )
    origins = collect_sorted_rows(backtest_df.select("origin_date").distinct())
    assert origins == [(day(n),) for n in (93, 107, 121, 135)]
    early_df = backtest_df.where(backtest_df.origin_date <= day(121))
    columns = ["origin_date", "horizon_days", "predicted_requests", "upper_bound"]
    assert collect_sorted_rows(
        early_df.where("name IS NULL"), *columns
    ) == collect_sorted_rows(early_df.dropna(), *columns)


def test_rolling_fit_matches_direct_fit_on_history_up_to_origin(spark):
    rng = random.Random(11)
    counts = {n: noise_free_count(n) + rng.randrange(60) for n in range(260) if n % 9}
    counts_df = make_counts_df(spark, {"a": counts})
    backtest_df = backtest.rolling_origin_backtest(
        counts_df, ["name"], selection.CANDIDATE_SPECS, min_days=1
    )
    spec_col = explode(array(*[spec.column() for spec in selection.CANDIDATE_SPECS]))
    train_df = counts_df.where(col("day") <= day(231)).withColumn("design", spec_col)
    models = forecast.forecast_fit(
        train_df, "day", "requests_count", ["name"], col("design")
    )
    direct_df = forecast.dated_forecast(models, keys=["design_name"])
    columns = ["design_name", "round(predicted_requests, 6)", "round(upper_bound, 6)"]
    rolling_rows = collect_sorted_rows(
        backtest_df.where(col("origin_date") == day(231)), *columns
    )
    assert rolling_rows == collect_sorted_rows(
        direct_df.where(direct_df.forecast_date.isin(*map(day, counts))), *columns
    )


def test_far_future_date_adds_only_one_fit(spark):
    counts_df = make_counts_df(
        spark, {"a": dict.fromkeys([*range(141), 14 * 200_000], 5)}
    )
    fits_df = rolling_fits(
        counts_df, ["name"], [forecast.PRODUCTION_SPEC], date_span(counts_df).last, 14
    )
    assert collect_sorted_rows(fits_df, "observed_days") == [
        (n,) for n in range(1, 142, 14)
    ]


def test_next_day_model_fits_small_training_set(spark):
    features_df = next_day.lag_features(
        make_counts_df(spark, {"a": {n: 3 * n for n in range(30)}}), ["name"]
    )
    model = next_day.fit_next_day(features_df.where(col("day") < day(29)))
    actual, predicted = collect_sorted_rows(
        next_day.predict_next_day(features_df, model, ["name"])
    )[-1][2:]
    assert predicted == pytest.approx(actual, abs=5)


def test_model_spec_is_promoted_only_if_it_outperforms_current_spec(spark):
    rising_counts = {n: noise_free_count(n) for n in range(400)}
    series = {
        "well served": rising_counts,
        "badly served": rising_counts,
        "too short": {399: 3},
    }
    current_specs_df = make_df(
        spark, [("badly served", "weekday_mean")], "name string, design_name string"
    )
    decisions_df = selection.select_model_specs(
        make_counts_df(spark, series), ["name"], current_specs_df
    )
    assert collect_sorted_rows(decisions_df, "name", "promoted", "design_name") == [
        ("badly served", True, "anchored_trend"),
        ("too short", False, "anchored_trend"),
        ("well served", False, "anchored_trend"),
    ]


def test_forecast_and_backtest_use_promoted_city_spec(spark, warehouse):
    # Growth is quadratic, so a linear trend fitted to the full history increasingly underpredicts.
    days = [day(n) for n in range(280) for _ in range(1 + n * n // 1000)]
    requests_df = make_requests_df(
        spark, [make_raw_row(1, at(str(d)), borough="BRONX") for d in days]
    )
    rebuilds.rebuild_totals(warehouse, requests_df)
    city_decision = (
        forecasting.select_models(warehouse, requests_df)
        .where("level = 'city'")
        .first()
    )
    assert (
        city_decision.promoted
        and city_decision.design_name != forecast.PRODUCTION_SPEC.name
    )
    forecasting.run_forecast(warehouse)
    forecasting.run_backtest(warehouse)
    for model_table in (forecasting.DEMAND_MODEL, forecasting.EVAL_MODEL):
        assert (
            warehouse.read(model_table).first().design_name == city_decision.design_name
        )


def test_monthly_outlook_captures_real_but_not_spurious_seasonality(spark):
    def seasonal_rate(n):
        return 40 * np.exp(np.cos(n * 2 * np.pi / 365.25)) * (0.6 if n % 7 > 4 else 1)

    rng = np.random.default_rng(7)
    heating_counts = {
        n: int(rng.poisson(seasonal_rate(n))) for n in range(731) if n != 100
    }
    future_rates = pd.Series({day(n): seasonal_rate(n) for n in range(731, 731 + 365)})
    expected_monthly = future_rates.groupby(lambda date: date.replace(day=1)).sum()

    def predict_monthly(series):
        rows = [
            (name, day(n), count)
            for name in series
            for n, count in series[name].items()
        ]
        counts_df = make_df(spark, rows, "name string, day date, requests_count bigint")
        outlook_df = seasons.monthly_outlook(
            seasons.fit_seasonal_models(counts_df, ["name"]), ["name"]
        )
        assert outlook_df.first().method == (
            "level_only" if "young" in series else "seasonal"
        )
        return [row[-1] for row in collect_sorted_rows(outlook_df)]

    predicted = predict_monthly({"heating": heating_counts, None: {400: 1}})
    assert predicted[:12] == pytest.approx(expected_monthly.tolist(), rel=0.08)
    assert all(0 < value < 0.1 for value in predicted[12:])
    assert all(
        275 < value < 315
        for value in predict_monthly({"young": dict.fromkeys(range(60), 10)})
    )


def test_smoothing_weights_match_recursive_exponential_smoothing():
    rng = random.Random(9)
    counts = {day(n): rng.randrange(20) for n in range(60) if n % 11}
    level, weekday_offsets = 0.0, np.zeros(7)
    for date, count in counts.items():
        step = 0.2 * (count - level - weekday_offsets[date.weekday()])
        level += step
        weekday_offsets[date.weekday()] += step
    weights = segments.smoothing_weights(list(counts), 0.2)
    assert np.array(list(counts.values())) @ weights == pytest.approx(
        level + weekday_offsets
    )


def test_next_day_prediction_has_no_target_leakage(spark, warehouse):
    rng = random.Random(10)
    request_days = [n for n in range(170) for _ in range(rng.randrange(1, 6))]

    def train_and_predict(day_offsets):
        rows = [make_raw_row(1, at(f"{day(n)} 09:00"), agency="A") for n in day_offsets]
        rows += [
            make_raw_row(2, at(f"{day(169)} 09:00"), agency=name)
            for name in ("new", None)
        ]
        holdout_df = forecasting.train_next_day_model(
            warehouse, make_requests_df(spark, rows)
        )
        return dict(
            collect_sorted_rows(holdout_df, "target_date", "predicted_requests")
        )

    baseline = train_and_predict(request_days)
    with_spike = train_and_predict(request_days + [150] * 80)
    assert len(baseline) == 60
    assert all(
        baseline[day(n)] == pytest.approx(with_spike[day(n)]) for n in range(110, 151)
    )
    assert baseline[day(151)] != with_spike[day(151)]


def test_published_forecast_and_backtest_meet_accuracy_thresholds(spark, data):
    counts_pdf = get_daily_counts(data)
    forecast_pdf = forecasts.demand_forecast(spark, data).toPandas()
    assert (
        0.5
        <= forecast_pdf.predicted_requests.mean() / counts_pdf.n.tail(56).mean()
        <= 2
    )
    assert forecast_pdf.generated_at.nunique() == 1
    backtest_pdf = forecasts.forecast_backtest(spark, data).toPandas().dropna()
    training_mean = counts_pdf.n[
        counts_pdf.day < counts_pdf.day.max() - dt.timedelta(59)
    ].mean()
    baseline_rmse = np.sqrt(
        ((backtest_pdf.actual_requests - training_mean) ** 2).mean()
    )
    assert backtest_pdf.rmse.max() <= 1.25 * baseline_rmse


def test_rolling_backtest_has_expected_coverage_and_mse_near_weekday_baseline(
    spark, data
):
    counts_pdf = get_daily_counts(data, "clean_borough")
    weekday_groups = dict(
        iter(counts_pdf.groupby(["clean_borough", counts_pdf.day.map(dt.date.weekday)]))
    )
    backtest_pdf = (
        forecasts.rolling_origin_backtest(spark, data).fillna("<null>").toPandas()
    )

    def predict_weekday_mean(row):
        group_pdf = weekday_groups[
            row.borough, (row.origin_date.weekday() + row.horizon_days) % 7
        ]
        return group_pdf.n[group_pdf.day <= row.origin_date].mean()

    actual = backtest_pdf.actual_requests
    baseline = backtest_pdf.apply(predict_weekday_mean, axis=1)
    assert (
        0.85
        <= actual.between(backtest_pdf.lower_bound, backtest_pdf.upper_bound).mean()
        <= 0.995
    )
    mse = ((actual - backtest_pdf.predicted_requests) ** 2).mean()
    assert mse <= 1.25 * ((actual - baseline) ** 2).mean()


def test_next_day_model_outperforms_seasonal_naive_baseline(spark, data):
    counts = get_daily_counts(data, "agency").set_index(["agency", "day"]).n.to_dict()
    rows = forecasts.calendar_feature_forecast(spark, data).collect()
    assert all(
        actual == counts.get((agency, date), 0) for agency, date, actual, _ in rows
    )
    assert min(row.predicted_requests for row in rows) >= 0
    week = dt.timedelta(7)
    naive_sse = sum(
        (n - counts.get((agency, date - week), 0)) ** 2 for agency, date, n, _ in rows
    )
    assert sum((actual - predicted) ** 2 for *_, actual, predicted in rows) <= naive_sse


def test_reconciled_forecasts_sum_across_hierarchy_and_track_recent_means(spark, data):
    forecast_pdf = (
        forecasts.reconciled_forecasts(spark, data).fillna("<null>").toPandas()
    )
    counts_pdf = get_daily_counts(data, "clean_borough", "complaint_type")
    counts_pdf = counts_pdf.rename(columns={"clean_borough": "borough"})
    counts_pdf["recent"] = counts_pdf.n * (
        counts_pdf.day > counts_pdf.day.max() - dt.timedelta(56)
    )
    segments_pdf = forecast_pdf[forecast_pdf.level == "segment"].assign(city="all")
    assert (forecast_pdf.predicted_requests >= 0).all()
    keys_by_level = {
        "city": [],
        "borough": ["borough"],
        "segment": ["borough", "complaint_type"],
    }
    for level, keys in keys_by_level.items():
        keys = ["city", *keys]
        level_pdf = forecast_pdf[forecast_pdf.level == level].assign(city="all")
        daily_predictions = level_pdf.set_index(
            [*keys, "forecast_date"]
        ).predicted_requests.sort_index()
        segment_sums = segments_pdf.groupby(
            [*keys, "forecast_date"]
        ).predicted_requests.sum()
        assert np.allclose(daily_predictions, segment_sums)
        history_pdf = counts_pdf.assign(city="all").groupby(keys)[["n", "recent"]].sum()
        series_groups = level_pdf.groupby(keys)
        assert (series_groups.size() == 14).all()
        assert series_groups.history_requests.max().to_dict() == history_pdf.n.to_dict()
        ratio = series_groups.predicted_requests.mean() / (history_pdf.recent / 56)
        assert ratio[history_pdf.recent >= 500].between(0.5, 2).all()


def test_calibrated_bounds_reflect_skewed_errors_and_cover_new_samples(spark):
    rng = random.Random(8)

    def sample_skewed_count():
        return 90 + round(rng.expovariate(0.1))

    backtest_rows = [
        (name, sample_skewed_count(), 100.0) for name in [None] * 700 + ["new"] * 39
    ]
    backtest_df = make_df(
        spark,
        backtest_rows,
        "name string, actual_requests bigint, predicted_requests double",
    )
    forecast_df = make_df(
        spark,
        [(name, 100.0, 80.0, 120.0) for name in ("new", "unseen", None)],
        "name string, predicted_requests double, lower_bound double, upper_bound double",
    )
    calibrated_df = backtest.calibrate_bounds(forecast_df, backtest_df, ["name"])
    unseen_row, new_row, (_, lower, upper) = collect_sorted_rows(
        calibrated_df, "trials", "lower_bound", "upper_bound"
    )
    methods = collect_sorted_rows(calibrated_df, "trials", "bounds_method")
    assert methods == [(0, "model"), (39, "model"), (700, "past_errors")]
    assert (unseen_row, new_row) == ((0, 80, 120), (39, 80, 120))
    assert [lower, upper] == pytest.approx(
        np.quantile([row[1] for row in backtest_rows[:700]], [0.025, 0.975])
    )
    assert (
        0.93
        <= np.mean([lower <= sample_skewed_count() <= upper for _ in range(2000)])
        <= 0.995
    )


def test_calibrated_forecast_covers_every_borough_and_stays_within_bounds(spark, data):
    rows = forecasts.calibrated_forecast(spark, data).collect()
    assert (
        len(rows)
        == 14 * get_daily_counts(data, "clean_borough").clean_borough.nunique()
    )
    calibrated_rows = [row for row in rows if row.trials >= 40]
    assert calibrated_rows
    assert all(
        0 <= r.lower_bound <= r.predicted_requests <= r.upper_bound
        for r in calibrated_rows
    )


def test_tracking_retains_earlier_forecasts_and_warns_on_persistent_bias(
    spark, warehouse, caplog
):
    def load_daily_totals(num_days):
        counts = {n: 100 if n < 28 else 130 for n in range(num_days)}
        warehouse.replace(tables.DAILY_TOTALS, make_daily_totals_df(spark, counts))

    load_daily_totals(28)
    forecasting.run_forecast(warehouse)
    assert forecasting.check_forecast(warehouse).isEmpty()
    load_daily_totals(33)
    tracking_rows = collect_sorted_rows(
        forecasting.check_forecast(warehouse), "tracking_signal", "is_outside_band"
    )
    assert tracking_rows == [(n, True) for n in range(1, 6)]
    assert f"above the forecast up to {day(32)}" in caplog.text
    forecasting.run_forecast(warehouse)
    load_daily_totals(34)
    assert forecasting.check_forecast(warehouse).count() == 6
