"""Tests for reports and models on synthetic data with known patterns or hand-computed results."""

import datetime as dt

import numpy as np
import pytest

from civitally import schemas
from civitally.functions.geo import METRES_PER_LATITUDE, METRES_PER_LONGITUDE
from civitally.models.zones import fit_zones
from civitally.operators import changes, demand, lateness, quality, service_levels
from civitally.operators.requests import parse_requests
from civitally.queries.forecasts import forecast_tracking
from tests.comparison import collect_sorted_rows
from tests.sample_data import (
    at,
    make_df,
    make_raw_df,
    make_raw_row,
    make_requests_df,
    write_data_folder,
)


def day(offset):
    return at("2024-01-01") + dt.timedelta(days=offset)


def add_arrival_metadata(rows):
    return [
        {"arrival_id": n, "arrived_at": day(offset), **row}
        for n, (offset, row) in enumerate(rows)
    ]


def make_arrivals_df(spark, rows):
    """Build a parsed arrivals DataFrame from (day offset, raw row) pairs."""
    return parse_requests(
        make_df(spark, add_arrival_metadata(rows), schemas.RAW_ARRIVALS)
    )


@pytest.mark.parametrize("volume", [1, 100])
def test_demand_shifts_detects_only_sustained_step_changes(spark, volume):
    rates_expr = """stack(5,
        'season', 12 + 10 * cos(id * 2 * pi() / 365.25), 'constant', 30D,
        'step', if(id < 500, 4D, 12D), 'surge', if(id BETWEEN 600 AND 640, 15D, 3D),
        'storm', if(id = 700, 600D, 3D)) AS (complaint_type, rate)"""
    daily_rates_df = spark.range(790).selectExpr(
        "DATE '2024-01-01' + int(id) AS created_date", rates_expr
    )
    explode_expr = f"explode(sequence(1, int(round(rate * {volume}))))"
    shifts_df = demand.demand_shifts(
        daily_rates_df.selectExpr("*", "'' AS borough", explode_expr)
    )
    assert collect_sorted_rows(shifts_df, "complaint_type", "shift_date") == [
        ("step", day(500).date())
    ]


def test_nowcast_includes_late_arrivals_regardless_of_delay(spark):
    old_rows = [
        (offset, make_raw_row(key, day(0))) for key, offset in enumerate([0, 0, 5, 45])
    ]
    recent_rows = [(50, make_raw_row(key, day(50))) for key in range(10, 13)]
    arrivals_df = make_arrivals_df(spark, old_rows + recent_rows)
    nowcast_df = changes.arrival_nowcast(arrivals_df, make_requests_df(spark, []))
    assert collect_sorted_rows(nowcast_df) == [(day(50).date(), 3, 0.5, 6.0)]


def test_duplicates_in_history_do_not_bias_tracking_signal(spark, tmp_path):
    def make_daily_rows(offset):
        return [make_raw_row(10 * offset + n, day(offset)) for n in range(5)]

    history = [
        row
        for n in range(28)
        for row in [*make_daily_rows(n) * 2, make_raw_row(None, day(n))]
    ]
    arrivals = add_arrival_metadata(
        (n + 1, row) for n in range(28, 33) for row in make_daily_rows(n) * 2
    )
    data_dir = write_data_folder(
        tmp_path, {"raw_requests": history, "raw_arrivals": arrivals}
    )
    tracking_df = forecast_tracking(spark, data_dir)
    assert (
        collect_sorted_rows(tracking_df, "actual_requests", "predicted_requests")
        == [(5, 5.0)] * 5
    )


def test_recent_backlog_clears_faster_than_aged_backlog(spark):
    # Of four old requests, two closed after 3 days and one after 20. A fifth was just created.
    rows = [
        make_raw_row(1, day(0), closed_at)
        for closed_at in (day(3), day(3), day(20), None)
    ]
    survival_df = service_levels.closure_survival(
        make_requests_df(spark, [*rows, make_raw_row(2, day(90))])
    )
    assert collect_sorted_rows(service_levels.backlog_clearance(survival_df)) == [
        (None, 2, 0.5, 0.75)
    ]


def make_closed_requests(offset, complaint_type, num_requests, num_late, **columns):
    return [
        make_raw_row(
            1,
            day(offset),
            day(offset + (9 if n < num_late else 1)),
            complaint_type=complaint_type,
            **columns,
        )
        for n in range(num_requests)
    ]


def test_lateness_by_zip_adjusts_for_complaint_type_mix(spark):
    rows = make_closed_requests(0, "slow", 10, 8, incident_zip="00001") + [
        make_raw_row(1, day(99))
    ]
    rows += make_closed_requests(0, "quick", 16, 12, incident_zip="00002")
    rows += make_closed_requests(0, "quick", 16, 4, incident_zip="00003")
    assert collect_sorted_rows(
        lateness.lateness_by_zip(make_requests_df(spark, rows))
    ) == [
        ("00001", 10, 8, 8.0, 0.0),
        ("00002", 16, 12, 8.0, 2.0),
        ("00003", 16, 4, 8.0, -2.0),
    ]


def test_lateness_change_decomposes_into_mix_and_pace_effects(spark):
    rows = (
        make_closed_requests(0, "slow", 4, 4)
        + make_closed_requests(0, "quick", 12, 0)
        + [make_raw_row(1, day(99))]
    )
    rows += make_closed_requests(31, "slow", 8, 8) + make_closed_requests(
        31, "quick", 8, 0
    )
    rows += make_closed_requests(60, "slow", 8, 4) + make_closed_requests(
        60, "quick", 8, 0
    )
    change_df = lateness.lateness_change(make_requests_df(spark, rows))
    effects = collect_sorted_rows(
        change_df, "month(month)", "mix_effect", "pace_effect"
    )
    assert effects == [(2, 0.25, 0.0), (3, 0.0, -0.25)]


def test_coordinate_repair_uses_highest_priority_source(spark):
    def make_row(key, address, latitude=None, longitude=None, incident_zip="00001"):
        address_fields = {"incident_address": address, "incident_zip": incident_zip}
        return make_raw_row(
            key, None, latitude=latitude, longitude=longitude, **address_fields
        )

    rows = [
        make_row(0, "1 ELM ROW", latitude, -74.0) for latitude in (40.25, 40.25, 41.0)
    ]
    rows += [
        make_row(1, "1 ELM ROW", -73.5, 40.75),
        make_row(2, " 1 elm  row", 0.0, 0.0),
    ]
    rows += [make_row(3, "2 OAK ROW"), make_row(4, "1 ELM ROW", incident_zip="00002")]
    repaired_df = quality.coordinate_repair(make_raw_df(spark, rows))
    assert collect_sorted_rows(
        repaired_df, "unique_key_str", "method", "repaired_latitude"
    ) == [
        ("1", "swapped", 40.75),
        ("2", "address", 40.25),
        ("3", "postal_code", 40.5),
        ("4", None, None),
    ]


def test_delivery_drift_flags_recoded_value_in_its_arrival_week(spark):
    history_df = make_requests_df(
        spark, [make_raw_row(1, None, agency=code) for code in "AAAB"]
    )
    weekly_codes = [
        (offset, code) for offset, codes in ((0, "ABAA"), (7, "aaAB")) for code in codes
    ]
    arrivals_df = make_arrivals_df(
        spark,
        [(offset, make_raw_row(1, None, agency=code)) for offset, code in weekly_codes],
    )
    drift_df = quality.delivery_drift(arrivals_df, history_df, ["agency"])
    assert collect_sorted_rows(drift_df, "distance", "new_values") == [
        (0.0, 0),
        (0.5, 1),
    ]
    assert collect_sorted_rows(drift_df)[1][-1] == "a"


def test_field_revisions_compare_first_and_last_delivery_per_request(spark):
    status_sequences = [(None, "a"), ("a", None), ("a", "b"), ("a", "b", "a"), ("a",)]
    rows = [
        (offset, make_raw_row(key, None, status=status))
        for key, statuses in enumerate(status_sequences)
        for offset, status in enumerate(statuses)
    ]
    revisions_df = changes.field_revisions(make_arrivals_df(spark, rows), ["status"])
    assert collect_sorted_rows(revisions_df) == [(None, "status", 4, 1, 1, 1)]


def test_transition_duration_starts_at_first_delivery_of_previous_status(spark):
    deliveries = [(0, 1, "Open"), (1, 1, "Open"), (2, 1, "Closed")]
    deliveries += [(0, 2, "Open"), (12, 2, "Closed"), (13, 2, "Open")]
    rows = [
        (offset, make_raw_row(key, None, status=status))
        for offset, key, status in deliveries
    ]
    transitions_df = changes.status_transitions(
        changes.status_history(make_arrivals_df(spark, rows))
    )
    assert collect_sorted_rows(transitions_df) == [
        ("Closed", "Open", 1, 24, 24),
        ("Open", "Closed", 2, 168, 264),
    ]


@pytest.mark.parametrize("strays", [4000, 4200, 100_000])
def test_fit_zones_separates_two_hotspots_regardless_of_background_noise(spark, strays):
    hotspots = np.array([[40.503, -73.997], [40.528, -73.972]])
    noise_points = np.random.default_rng(strays).uniform(
        [40, -75], [41, -73], (strays, 2)
    )
    hotspots_df = spark.range(500_000).selectExpr(
        f"stack(2, {'D, '.join(map(str, hotspots.flat))}D)"
    )
    requests_df = make_df(
        spark, map(tuple, noise_points), "latitude double, longitude double"
    ).union(hotspots_df)
    zone_rows = collect_sorted_rows(fit_zones(requests_df))

    grid = [
        (40 + (y + 0.5) / 3, -75 + (x + 0.5) / 3) for y in range(3) for x in range(6)
    ]
    offsets = (noise_points[:, None] - [*grid, *hotspots]) * [
        METRES_PER_LATITUDE,
        METRES_PER_LONGITUDE,
    ]
    reference_cost = (offsets**2).sum(axis=2).min(axis=1).sum()
    assert sum(count * rms**2 for *_, count, rms in zone_rows) <= 1.25 * reference_cost
