"""Tests comparing spatial operators with brute-force reference implementations."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from civitally.models import zones
from civitally.operators.centres import demand_centres
from civitally.operators.proximity import (
    ProximityConfig,
    incident_clusters,
    nearby_duplicate_reports,
)
from civitally.queries import estimates, places
from civitally.queries.sql_terms import HISTORY
from tests.comparison import collect_sorted_rows, run_sql
from tests.sample_data import at, make_raw_df, make_raw_row, make_requests_df

METRES_PER_DEGREE = np.array([111_000, 84_000])


def generate_dense_reports():
    """Generate (key, offset in seconds, complaint type, point) tuples.

    Includes scattered points, a hotspot with tied timestamps, and a dense cluster centred
    just outside the hotspot's match radius.
    """
    rng = random.Random(5)

    def sample_point(north, east, stddev):
        offsets = np.array([rng.gauss(north, stddev), rng.gauss(east, stddev)])
        return tuple(
            (np.array([40.7434, -73.92]) + offsets / METRES_PER_DEGREE).tolist()
        )

    scattered = [(rng.randrange(60_000), sample_point(0, 0, 250)) for _ in range(400)]
    hotspot = [
        (rng.choice([0, 0, 1, 3600, 3601, 7201]), sample_point(0, 0, 0))
        for _ in range(150)
    ]
    boundary_cluster = [
        (rng.randrange(3600), sample_point(104, 0, 3)) for _ in range(150)
    ]
    return [
        (rng.randrange(2500), seconds, rng.choice(["Noise", "Noise", "Heat"]), point)
        for seconds, point in scattered + hotspot + boundary_cluster
    ]


@pytest.mark.parametrize("tile_rows", [100, 100_000])
def test_duplicates_and_incident_clusters_match_brute_force(spark, tile_rows):
    reports = generate_dense_reports()
    start = at("2024-03-09 23:30")
    originals = {}
    cluster_by_key = {key: {key} for key, *_ in reports}
    for a, b in itertools.combinations(sorted(reports, key=lambda r: (r[1], r[0])), 2):
        if a[0] != b[0] and a[2] == b[2] and b[1] - a[1] <= 3600:
            if math.hypot(*np.subtract(a[3], b[3]) * METRES_PER_DEGREE) <= 100:
                originals.setdefault(b[0], (a[0], start + dt.timedelta(seconds=a[1])))
                if cluster_by_key[a[0]] is not cluster_by_key[b[0]]:
                    merged = cluster_by_key[a[0]] | cluster_by_key[b[0]]
                    cluster_by_key.update(dict.fromkeys(merged, merged))

    rows = [
        make_raw_row(
            key,
            start + dt.timedelta(0, seconds),
            complaint_type=complaint_type,
            latitude=y,
            longitude=x,
        )
        for key, seconds, complaint_type, (y, x) in reports
    ]
    requests_df = make_requests_df(spark, rows + rows[:50] + [{}])
    config = ProximityConfig(tile_rows=tile_rows)
    assert collect_sorted_rows(nearby_duplicate_reports(requests_df, config)) == [
        (key, *original) for key, original in sorted(originals.items())
    ]
    assert collect_sorted_rows(incident_clusters(requests_df, config)) == [
        (key, min(members), len(members))
        for key, members in sorted(cluster_by_key.items())
    ]


def mean_distance(points, centre):
    return np.hypot(*((points - centre) * METRES_PER_DEGREE).T).mean()


def find_min_mean_distance(points):
    """Find the minimum mean distance by coarse-to-fine grid search, which relies on convexity."""
    centre = points.mean(axis=0)
    radius = np.ptp(points, axis=0).max()
    grid = np.array(list(itertools.product(np.linspace(-1, 1, 7), repeat=2)))
    for _ in range(45):
        centre = min(
            centre + radius * grid,
            key=lambda candidate: mean_distance(points, candidate),
        )
        radius *= 0.7
    return mean_distance(points, centre)


def assert_geometric_medians(centres_df, groups):
    centre_by_group = {(row[0], row[1]): row[2:] for row in centres_df.collect()}
    assert centre_by_group.keys() == groups.keys()
    for group, (count, latitude, longitude, mean_metres) in centre_by_group.items():
        points = np.array(groups[group])
        assert count == len(points)
        assert mean_metres == pytest.approx(
            mean_distance(points, [latitude, longitude])
        )
        assert mean_metres <= 1.001 * find_min_mean_distance(points)


def test_demand_centres_handle_degenerate_groups(spark):
    rng = random.Random(6)
    uniform_points = [
        (rng.uniform(40.5, 40.9), rng.uniform(-74.1, -73.7)) for _ in range(200)
    ]
    groups = {
        ("one point", None): [(40.1, -73.3)] * 7,
        ("two points", None): [(40.0, -75.0), (41.0, -73.0)],
        ("narrow majority", None): [(40.6, -74.0)] * 101 + [(40.8, -73.8)] * 100,
        ("line", "BRONX"): [(40.5 + step**3 / 1e5, -74.0) for step in range(30)],
        (None, "BRONX"): uniform_points + [(40.88, -73.72)] * 180,
    }
    rows = [
        {
            "agency": agency,
            "borough": borough,
            "latitude": latitude,
            "longitude": longitude,
        }
        for (agency, borough), points in groups.items()
        for latitude, longitude in [*points, (0.0, 0.0), (None, None)]
    ]
    centres_df = demand_centres(make_raw_df(spark, rows))
    assert_geometric_medians(centres_df, groups)
    assert ("one point", None, 7, 40.1, -73.3, 0.0) in collect_sorted_rows(centres_df)


def test_demand_centres_are_geometric_medians_on_input_dataset(spark, data):
    groups = {}
    located_sql = (
        "SELECT agency, clean_borough, latitude, longitude FROM history WHERE located"
    )
    for agency, borough, *point in run_sql(f"WITH {HISTORY} {located_sql}", data):
        groups.setdefault((agency, borough), []).append(point)
    assert_geometric_medians(places.demand_centres(spark, data), groups)


def check_zones_and_get_cost(zone_rows, points):
    """Validate the zones against the points and return the within-cluster sum of squares."""
    centres = [row[1:3] for row in zone_rows]
    assert [row[0] for row in zone_rows] == list(range(1, len(zone_rows) + 1))
    assert centres == sorted(centres)
    squared_distances = (
        ((points[:, None] - np.array(centres)) * METRES_PER_DEGREE) ** 2
    ).sum(axis=2)
    for index, (_, latitude, longitude, count, rms) in enumerate(zone_rows):
        in_zone = squared_distances.argmin(axis=1) == index
        assert count == in_zone.sum() > 0
        assert rms == pytest.approx(math.sqrt(squared_distances[in_zone, index].mean()))
        assert mean_distance(points[in_zone].mean(axis=0), [latitude, longitude]) <= 100
    return squared_distances.min(axis=1).sum()


def test_fit_zones_recovers_imbalanced_synthetic_clusters(spark):
    rng = np.random.default_rng(7)
    centres = list(
        itertools.product(np.linspace(40.1, 40.9, 5), np.linspace(-74.8, -73.2, 4))
    )
    sizes = [5000] + [4] * 19
    clusters = [
        centre + rng.normal(0, 1e-4, (size, 2)) for centre, size in zip(centres, sizes)
    ]
    points = np.concatenate(clusters)
    raw_df = make_raw_df(
        spark, [{"latitude": y, "longitude": x} for y, x in points.tolist()] + [{}]
    )
    zones_df = zones.fit_zones(raw_df)
    reference_cost = sum(
        (((cluster - cluster.mean(axis=0)) * METRES_PER_DEGREE) ** 2).sum()
        for cluster in clusters
    )
    assert (
        check_zones_and_get_cost(collect_sorted_rows(zones_df), points)
        <= 1.01 * reference_cost
    )
    sizes = zones.assign_zones(raw_df, zones_df).groupBy("zone_id").count()
    assert collect_sorted_rows(sizes) == [
        *collect_sorted_rows(zones_df, "zone_id", "requests_count"),
        (None, 1),
    ]


def test_fit_zones_creates_one_zone_per_distinct_point_for_small_input(spark):
    rows = [{"latitude": 40.7, "longitude": -74.0 + step * 1e-9} for step in (2, 1, 1)]
    zones_df = zones.fit_zones(make_raw_df(spark, rows))
    assert collect_sorted_rows(zones_df, "zone_id", "requests_count", "rms_metres") == [
        (1, 2, 0.0),
        (2, 1, 0.0),
    ]


def test_service_zones_are_deterministic_on_input_dataset(spark, data):
    located_sql = (
        f"WITH {HISTORY} SELECT latitude, longitude FROM history WHERE located"
    )
    zone_rows = collect_sorted_rows(estimates.service_zones(spark, data))
    assert len(zone_rows) == 20
    check_zones_and_get_cost(zone_rows, np.array(run_sql(located_sql, data)))
    assert collect_sorted_rows(estimates.service_zones(spark, data)) == zone_rows
