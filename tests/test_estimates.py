"""Tests comparing models with baselines on holdout data, and sketches with exact results."""

import bisect
import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from civitally.models import closure
from civitally.operators import sketches
from civitally.plans import training
from civitally.queries import estimates, streams
from civitally.queries.sql_terms import ARRIVALS, HISTORY
from tests.comparison import collect_sorted_rows, run_sql
from tests.sample_data import at, make_raw_row, make_requests_df


def run_reference_query(data, sql):
    return run_sql(f"WITH {HISTORY}, {ARRIVALS} {sql}", data)


def test_response_time_model_is_comparable_to_complaint_type_median_baseline(
    spark, data
):
    train_sql = "FROM dated, span WHERE closed_date < last_day - 59 AND hours >= 0"
    medians = dict(
        run_reference_query(
            data, f"SELECT complaint_type, median(hours) {train_sql} GROUP BY 1"
        )
    )
    ((global_median,),) = run_reference_query(data, f"SELECT median(hours) {train_sql}")
    holdout_sql = (
        "SELECT unique_key_str, complaint_type, created_at, hours FROM dated, span"
    )
    rows = estimates.response_time_model(spark, data).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        run_reference_query(data, f"{holdout_sql} WHERE created_date >= last_day - 59")
    )
    assert all(0 <= row.predicted_hours < math.inf for row in rows)
    actual, predicted, baseline = np.log1p(
        [
            (
                row.actual_hours,
                row.predicted_hours,
                medians.get(row.complaint_type, global_median),
            )
            for row in rows
            if row.actual_hours is not None and row.actual_hours >= 0
        ]
    ).T
    assert abs(predicted - actual).mean() <= 1.1 * abs(baseline - actual).mean()


def test_late_risk_model_is_comparable_to_agency_late_rate_baseline(spark, data):
    is_late_sql = "coalesce(hours > 168, true)"
    eligible_sql = "FROM dated, span WHERE coalesce(hours >= 0, true)"
    train_sql = (
        f"avg({is_late_sql}::INT) {eligible_sql} AND created_date < last_day - 74"
    )
    agency_rates = dict(
        run_reference_query(data, f"SELECT agency, {train_sql} GROUP BY 1")
    )
    ((global_rate,),) = run_reference_query(data, f"SELECT {train_sql}")
    holdout_sql = (
        f"SELECT unique_key_str, agency, created_at, {is_late_sql} {eligible_sql}"
    )
    rows = estimates.late_closure_risk(spark, data).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        run_reference_query(
            data,
            f"{holdout_sql} AND created_date BETWEEN last_day - 67 AND last_day - 8",
        )
    )
    assert all(0 <= row.late_probability <= 1 for row in rows)
    model_brier = np.mean([(row.late_probability - row.is_late) ** 2 for row in rows])
    baseline_brier = np.mean(
        [(agency_rates.get(row.agency, global_rate) - row.is_late) ** 2 for row in rows]
    )
    assert model_brier <= baseline_brier + 0.03


def test_stream_scores_each_request_once_and_beats_global_median_baseline(spark, data):
    first_arrivals_sql = "SELECT unique_key, arg_min(arrival_id, turn) FROM keyed WHERE created_at IS NOT NULL"
    rows = streams.stream_filing_scores(spark, data).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        run_reference_query(data, f"{first_arrivals_sql} GROUP BY 1")
    )
    assert all(0 <= row.late_probability <= 1 for row in rows)

    hours_by_key = dict(
        run_reference_query(
            data, "SELECT unique_key, max(hours) FROM keyed WHERE hours >= 0 GROUP BY 1"
        )
    )
    ((global_median,),) = run_reference_query(
        data, "SELECT median(hours) FROM history WHERE hours >= 0"
    )
    closed_rows = [row for row in rows if row.unique_key in hours_by_key]
    actual, predicted = np.log1p(
        [(hours_by_key[row.unique_key], row.predicted_hours) for row in closed_rows]
    ).T
    assert (
        abs(predicted - actual).mean() < abs(math.log1p(global_median) - actual).mean()
    )


def test_scoring_requires_trained_models(spark, warehouse):
    with pytest.raises(LookupError, match="response_time"):
        training.score_requests(warehouse, make_requests_df(spark, []))


def test_predictions_ignore_holdout_labels_and_handle_unseen_categories(
    spark, warehouse
):
    def make_request(created, hours, **columns):
        return make_raw_row(
            1, at(created), at(created) + dt.timedelta(hours=hours), **columns
        )

    quick = {"agency": "A", "complaint_type": "quick"}
    slow = {"agency": "B", "complaint_type": "slow"}
    train_rows = [
        make_request("2024-01-02", 2, **quick),
        make_request("2024-01-02", 400, **slow),
    ] * 60
    holdout_rows = [
        make_request("2024-06-04", hours, **columns)
        for columns in (quick, slow, {"complaint_type": "unseen"}, {})
        for hours in (1, 900)
    ]
    requests_df = make_requests_df(
        spark, [*train_rows, *holdout_rows, make_request("2024-06-20", 1)]
    )
    response_time_df = training.train_response_time_model(warehouse, requests_df)
    late_risk_df = training.train_late_risk_model(warehouse, requests_df)
    for predictions_df, column, low, high in [
        (response_time_df, "predicted_hours", 2, 400),
        (late_risk_df, "late_probability", 0, 1),
    ]:
        actual = collect_sorted_rows(
            predictions_df.select("complaint_type", column).distinct()
        )
        assert [name for name, _ in actual] == ["quick", "slow", "unseen", None]
        assert [value for _, value in actual[:2]] == pytest.approx(
            [low, high], rel=0.01, abs=0.01
        )
        assert all(value is not None for _, value in actual)

    empty_train_df = closure.late_risk_split(
        make_requests_df(spark, holdout_rows)
    ).training
    untrained_predictions_df = closure.predict_late_risk(
        requests_df, closure.fit_late_risk(empty_train_df)
    )
    assert untrained_predictions_df.dropna(subset="late_probability").isEmpty()


def test_borough_classifier_is_comparable_to_nearest_centroid_baseline(spark, data):
    is_known_borough_sql = (
        "clean_borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'ISLAND')"
    )
    is_train_sql = f"coalesce({is_known_borough_sql}, false) AND coalesce(created_date < last_day - 59, true)"
    geocoded_sql = "FROM history, span WHERE located"
    centroids = run_reference_query(
        data,
        f"SELECT clean_borough, avg(latitude), avg(longitude) {geocoded_sql} AND {is_train_sql} GROUP BY 1",
    )
    select_sql = f"SELECT unique_key_str, latitude, longitude, if({is_known_borough_sql}, clean_borough, NULL)"
    rows = estimates.borough_from_coordinates(spark, data).collect()
    expected = run_reference_query(
        data, f"{select_sql} {geocoded_sql} AND NOT ({is_train_sql})"
    )
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert len({row[1:3] for row in rows}) == len({(*row[1:3], row[4]) for row in rows})

    def predict_nearest_centroid(row):
        return min(
            centroids,
            key=lambda c: math.hypot((c[1] - row[1]) * 111, (c[2] - row[2]) * 84),
        )[0]

    labeled_rows = [row for row in rows if row.known_borough]
    accuracy = np.mean(
        [row.predicted_borough == row.known_borough for row in labeled_rows]
    )
    assert (
        accuracy
        >= np.mean(
            [predict_nearest_centroid(row) == row.known_borough for row in labeled_rows]
        )
        - 0.05
    )


def test_distinct_address_estimates_are_within_five_percent(spark, data):
    periods_sql = (
        "unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all']) AS period"
    )
    exact_rows = run_reference_query(
        data,
        f"""SELECT clean_borough, period, count(*), count(DISTINCT address)
        FROM (SELECT *, {periods_sql} FROM dated WHERE address IS NOT NULL)
        GROUP BY ALL ORDER BY ALL""",
    )
    approx_rows = collect_sorted_rows(estimates.approx_distinct_addresses(spark, data))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.05, abs=2)


def test_approximate_quantiles_are_within_rank_tolerance(spark, data):
    sorted_hours_sql = "SELECT month, complaint_type, list(hours ORDER BY hours) FROM dated WHERE hours >= 0"
    groups = run_reference_query(data, f"{sorted_hours_sql} GROUP BY ALL ORDER BY 1, 2")
    approx_rows = collect_sorted_rows(estimates.approx_response_quantiles(spark, data))
    for row, (month, complaint_type, hours) in zip(approx_rows, groups, strict=True):
        assert row[:3] == (month, complaint_type, len(hours))
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect.bisect_left(hours, value) + 1
            max_rank = bisect.bisect_right(hours, value)
            tolerance = 0.005 * len(hours) + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * len(hours) <= max_rank + tolerance


def assert_heavy_hitters_match(actual_df, exact_counts):
    total = sum(exact_counts.values())
    reported = {row.address: row for row in actual_df.collect()}
    assert {
        address for address, count in exact_counts.items() if count > 0.002 * total
    } <= reported.keys()
    for address, estimate, reported_total in reported.values():
        assert exact_counts[address] >= 0.001 * total == 0.001 * reported_total
        assert abs(estimate - exact_counts[address]) <= 0.0005 * total + 1


def test_heavy_hitter_addresses_match_exact_counts_within_tolerance(spark, data):
    exact_rows = run_reference_query(
        data,
        "SELECT address, count(*) FROM history WHERE address IS NOT NULL GROUP BY 1",
    )
    assert_heavy_hitters_match(
        estimates.approx_heavy_addresses(spark, data), dict(exact_rows)
    )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    def get_house_number(n):
        return 0 if n % 3 == 0 else n % 450 if n % 450 in (1, 2) else n

    house_number_sql = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 450 IN (1, 2) THEN id % 450 ELSE id END"
    )
    addresses_df = spark.range(300_000).selectExpr(
        f"concat(' ', {house_number_sql}, '  elm row') AS incident_address"
    )
    exact_counts = Counter(f"{get_house_number(n)} ELM ROW" for n in range(300_000))
    assert_heavy_hitters_match(sketches.heavy_addresses(addresses_df), exact_counts)


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, data):
    exact_rows = run_reference_query(
        data,
        """SELECT unique_key, count(*),
            coalesce(unique_key IN (SELECT unique_key FROM history), false)
        FROM keyed GROUP BY 1 ORDER BY 1""",
    )
    approx_rows = collect_sorted_rows(estimates.approx_known_key_filter(spark, data))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    confusion_matrix = Counter(
        (actual, predicted)
        for (*_, actual), (*_, predicted) in zip(exact_rows, approx_rows)
    )
    assert confusion_matrix[True, False] == 0
    assert (
        confusion_matrix[False, True]
        <= 0.02 * (confusion_matrix[False, True] + confusion_matrix[False, False]) + 3
    )
