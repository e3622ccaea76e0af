"""Tests for the skew-handling helpers and the execution plans of key queries."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from civitally import schemas
from civitally.operators import changes, joins, marts, ordered, sketches
from civitally.operators.components import connected_components
from civitally.operators.joins import broadcast_if_small, lookup_by_keys
from civitally.operators.ordered import exact_quantiles, running_total
from civitally.operators.requests import filter_created_on, parse_requests
from civitally.queries import dashboards, places
from civitally.sources.dataset import read_requests
from civitally.storage.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.plans import guarded_plans
from tests.sample_data import at, make_df, make_raw_df, make_raw_row


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_totals_carry_across_blocks(spark):
    rng = random.Random(1)
    sort_keys = sorted(rng.sample(range(-400_000, 400_000), 300))
    groups = {name: [rng.randint(-5, 9) for _ in sort_keys] for name in ("a", None)}
    rows = [
        (name, *pair)
        for name, values in groups.items()
        for pair in zip(sort_keys, values)
    ]
    totals_df = running_total(
        make_df(spark, rows, "g string, o bigint, v int"), ["g"], "o", col("v")
    )
    assert collect_sorted_rows(totals_df, "g", "o", "running_total", "group_total") == [
        (name, sort_key, total, sum(values))
        for name, values in groups.items()
        for sort_key, total in zip(sort_keys, itertools.accumulate(values))
    ]


def test_block_totals_are_summed_recursively_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BROADCAST_LIMIT_BYTES", 0)
    rng = random.Random(6)
    ids = sorted(
        {rng.randrange(-(1 << bits), 1 << bits) for bits in (20, 36, 52, 63) * 40}
    )
    df = make_df(spark, [(g, n) for g in "ab" for n in ids], "g string, id bigint")
    assert collect_sorted_rows(ordered.number_rows(df, ["g"], "id", "place")) == [
        (g, n, row_number, len(ids))
        for g in "ab"
        for row_number, n in enumerate(ids, 1)
    ]


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "one": [7],
        "ties": [1] * 50 + [10**9],
        None: rng.choices(range(10**6), k=500),
    }
    probabilities = {"low": 0.0, "mid": 0.5, "tail": 0.99, "top": 1.0}
    pairs = [(g, v) for g, values in groups.items() for v in values]
    df = make_df(spark, pairs, "g string, v bigint")
    for name, size, *quantiles in exact_quantiles(
        df, ["g"], "v", probabilities
    ).collect():
        assert size == len(groups[name])
        assert quantiles == pytest.approx(
            np.quantile(groups[name], list(probabilities.values()))
        )


def test_broadcast_hint_is_applied_only_within_size_limit(spark):
    df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    for limit, expect_hint in ((200_000, True), (50_000, False)):
        logical_plan = (
            broadcast_if_small(df, limit)._jdf.queryExecution().analyzed().toString()
        )
        assert ("broadcast" in logical_plan) == expect_hint


def make_keys_df(spark, keys):
    return make_df(spark, [(key,) for key in keys], "unique_key bigint")


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_lookup_finds_keys_regardless_of_distribution(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    rng = random.Random(7)
    random_keys = [
        rng.randrange(-(1 << bits), 1 << bits) for bits in range(1, 64) for _ in "abc"
    ]
    boundary_keys = [-(1 << 63), (1 << 63) - 1, (1 << 63) - 2]
    stored_keys = [*random_keys, *boundary_keys, *boundary_keys]
    for lookup_keys in (
        [*random_keys[::2], *boundary_keys[:2], None],
        boundary_keys[2:],
        [None],
        [],
    ):
        matched_df = lookup_by_keys(
            make_keys_df(spark, [*stored_keys, None]), make_keys_df(spark, lookup_keys)
        )
        assert collect_sorted_rows(matched_df) == sorted(
            (key,) for key in stored_keys if key in lookup_keys
        )


def test_lookup_skips_history_between_batch_keys_and_outliers(spark, tmp_path):
    first_key = 3_000_000_000
    folder = str(tmp_path / "history")
    spark.range(first_key, first_key + 10_000).toDF("unique_key").write.parquet(folder)
    batch_keys = range(first_key + 9_950, first_key + 10_050)
    batch_df = make_keys_df(spark, [*batch_keys, 7, first_key + 20, 9 * 10**18])
    matched_df = lookup_by_keys(spark.read.parquet(folder), batch_df)
    assert collect_sorted_rows(matched_df) == [
        (key,) for key in (first_key + 20, *batch_keys[:50])
    ]
    assert "PushedFilters: [Or(" in get_executed_plan(matched_df)
    ranges = joins._key_ranges(batch_df, "unique_key", batch_keys[50])
    assert sum(end - start + 1 for start, end in ranges) == batch_df.count()


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_merges_long_chains_and_hubs_across_partitions(
    spark, shuffled
):
    chain = list(range(600))
    if shuffled:
        random.Random(3).shuffle(chain)
    edges = [
        *itertools.pairwise(chain),
        *[(2000, n) for n in range(1000, 1200)],
        (-5, -4),
        (7, 7),
    ]
    labels_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), edges_per_task=100
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([2000, *range(1000, 1200)], 1000)
    assert collect_sorted_rows(labels_df) == sorted(
        (expected | {-5: -5, -4: -5}).items()
    )


def test_status_history_is_correct_when_key_spans_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    statuses = (
        random.Random(4).choices(["Open", "Closed", None], k=150) + ["Open"] * 250
    )
    rows = [
        {
            "arrival_id": n,
            "arrived_at": at("2025-01-01"),
            "unique_key_str": "1",
            "status": status,
        }
        for n, status in enumerate(statuses)
    ]
    history_df = changes.status_history(
        parse_requests(make_df(session, rows, schemas.RAW_ARRIVALS))
    )
    runs = [(status, len(list(run))) for status, run in itertools.groupby(statuses)]
    assert collect_sorted_rows(
        history_df, "version", "status", "deliveries", "is_current"
    ) == [(version, *run, version == len(runs)) for version, run in enumerate(runs, 1)]


def test_daily_metrics_shuffles_once_and_parses_each_timestamp_once(spark, data):
    plan = get_executed_plan(marts.daily_metrics(read_requests(spark, data)))
    assert plan.count("Exchange") == 1
    assert plan.count("RLIKE") == 2


@pytest.mark.parametrize(("days", "expected"), [(0, ""), (1, "0123"), (40, "012345")])
def test_raw_date_filter_matches_all_formats_and_is_pushed_down(
    spark, tmp_path, days, expected
):
    dates = [
        "03/01/2024",
        "3/01/2024",
        "03/1/2024",
        "3/1/2024",
        "3/11/2024",
        "04/1/2024",
    ]
    non_matching = [
        "3/1/20245 8:00:00 AM",
        "3/1/2024",
        "3/1/2024 13:00:00 PM",
        "1/3/2024 8:00:00 AM",
    ]
    raw_timestamps = [*[f"{date} 8:00:00 pm" for date in dates], *non_matching, None]
    folder = str(tmp_path / "raw")
    make_raw_df(
        spark, [make_raw_row(*pair) for pair in enumerate(raw_timestamps)]
    ).write.parquet(folder)
    target_dates = [dt.date(2024, 3, 1) + dt.timedelta(days=n) for n in range(days)]
    filtered_df = filter_created_on(spark.read.parquet(folder), target_dates)
    assert collect_sorted_rows(filtered_df, "unique_key_str") == [
        (key,) for key in expected
    ]
    assert ("StringStartsWith(" in get_executed_plan(filtered_df)) == (days == 1)


def test_scans_prune_columns_and_push_down_filters(spark, data):
    read_schema = "ReadSchema: struct<created_date_str:string>"
    assert read_schema in get_executed_plan(dashboards.daily_totals(spark, data))
    assert "PushedFilters: [IsNotNull(latitude)" in get_executed_plan(
        places.grid_density(spark, data)
    )


def test_plan_guard_detects_cross_join_behind_checkpoint(spark):
    with guarded_plans(spark), pytest.raises(AssertionError, match="NestedLoop"):
        materialize(spark.range(2).crossJoin(spark.range(2)))


def test_bloom_filter_is_probed_without_exploding_bitmap(spark):
    bloom_filter_df = materialize(sketches.key_filter(make_keys_df(spark, range(5000))))
    probed_df = sketches.probe_bloom_filter(
        make_keys_df(spark, [7, 7, -1]), bloom_filter_df
    )
    assert "explode(words" not in get_executed_plan(probed_df)
    assert collect_sorted_rows(probed_df) == [(-1, 1, False), (7, 2, True)]
