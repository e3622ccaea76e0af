"""End-to-end CLI tests, from loading an export file to publishing a forecast."""

import datetime as dt

import pytest

from civitally import cli, schemas
from civitally.cli import main
from civitally.plans import forecasting, maintenance
from civitally.storage import tables
from civitally.streaming.monitors import FEED_HEALTH
from tests.comparison import collect_sorted_rows
from tests.failures import stopped_at
from tests.sample_data import (
    EXPORT_HEADER,
    at,
    export_record,
    make_df,
    make_raw_df,
    make_raw_row,
)
from tests.sample_service import DAYS, URL, service


def test_builds_warehouse_from_sharded_export_after_interruption(warehouse, tmp_path):
    rows = [
        make_raw_row(n, at("2024-01-01") + dt.timedelta(days=n // 2))
        for n in range(200)
    ]
    (tmp_path / "export").mkdir()
    records = [EXPORT_HEADER, *map(export_record, rows)]
    (tmp_path / "export" / "all.csv").write_text("\n".join(records))
    shards_path = str(tmp_path / "shards")
    warehouse_args = ["--warehouse", warehouse.root, "--name", warehouse.name]

    main(["shard", str(tmp_path / "export"), shards_path, "--shards", "3", "--gzip"])
    with stopped_at("replace", tables.DAILY_TOTALS):
        main(["from-export", shards_path, *warehouse_args])
    main(["from-export", shards_path, *warehouse_args])
    main(["nightly", "--last", "2024-04-09", *warehouse_args])

    totals_df = warehouse.read(tables.DAILY_TOTALS)
    assert collect_sorted_rows(totals_df, "count(*)", "sum(total_requests)") == [
        (100, 200)
    ]
    forecast_df = warehouse.read(forecasting.FORECAST_RESULTS)
    assert collect_sorted_rows(forecast_df, "predicted_requests") == [(2.0,)] * 14
    assert collect_sorted_rows(warehouse.read(forecasting.EVAL_METRICS)) == [
        (60, 0.0, 0.0, 0.0)
    ]


def test_sql_resolves_tables_and_views_in_new_catalog(
    spark, warehouse, capsys, tmp_path
):
    rows = [make_raw_row(n, at("2024-01-01"), borough="01 QUEENS") for n in range(3)]
    warehouse.replace(tables.RAW_REQUESTS, make_raw_df(spark, rows))
    for command in (
        ["backfill"],
        ["marts"],
        ["backtest"],
        ["audit"],
        ["train", "key-filter"],
    ):
        main([*command, "--warehouse", warehouse.root, "--name", warehouse.name])
    other_name = f"{warehouse.name}_other"
    statement = f"""SELECT borough_location, requests_count,
        (SELECT count(*) FROM {other_name}_marts.eval_training) AS n
        FROM {other_name}_marts.borough_metrics"""
    main(["sql", statement, "--warehouse", warehouse.root, "--name", other_name])
    assert "|Queens,NewYorkCity,USA|3|0|" in capsys.readouterr().out.replace(" ", "")

    main(
        [
            "report",
            "daily_trend",
            "--warehouse",
            warehouse.root,
            "--name",
            warehouse.name,
        ]
    )
    statement = f"TABLE {other_name}_reports.daily_trend"
    main(["sql", statement, "--warehouse", warehouse.root, "--name", other_name])
    assert "|2024-01-01|3|0|" in capsys.readouterr().out.replace(" ", "")

    main(["star", "--warehouse", warehouse.root, "--name", warehouse.name])
    statement = f"TABLE {other_name}_marts.request_star"
    output = str(tmp_path / "result")
    main(
        [
            "sql",
            statement,
            "--output",
            output,
            "--warehouse",
            warehouse.root,
            "--name",
            other_name,
        ]
    )
    assert (
        collect_sorted_rows(spark.read.parquet(output), "date_id", "borough")
        == [(20240101, "QUEENS")] * 3
    )


def test_ingest_exits_with_error_when_fetch_fails(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "LiveService", lambda *_: service(spark, failing=DAYS[3:]))
    date_args = ["--first", str(DAYS[0]), "--last", str(DAYS[3])]
    with pytest.raises(SystemExit, match=f"Could not fetch {DAYS[3]};"):
        main(
            [
                "ingest",
                URL,
                *date_args,
                "--warehouse",
                warehouse.root,
                "--name",
                warehouse.name,
            ]
        )
    assert warehouse.read(tables.RAW_REQUESTS).count() == 7


def test_nightly_run_stays_pending_until_day_is_fetched(spark, warehouse, monkeypatch):
    options = [
        "--last",
        str(DAYS[3]),
        "--warehouse",
        warehouse.root,
        "--name",
        warehouse.name,
    ]
    monkeypatch.setattr(cli, "LiveService", lambda *_: service(spark, failing=DAYS[3:]))
    with pytest.raises(SystemExit):
        main(["ingest", URL, *options])
    main(["nightly", *options])
    monkeypatch.setattr(cli, "LiveService", lambda *_: service(spark))
    main(["ingest", URL, *options])
    main(["nightly", *options])
    assert collect_sorted_rows(
        warehouse.read(tables.DAILY_TOTALS), "total_requests"
    ) == [(5,)]


def test_arrival_files_populate_selected_stream_and_status_history(
    spark, warehouse, tmp_path
):
    warehouse_args = ["--warehouse", warehouse.root, "--name", warehouse.name]
    input_path = str(tmp_path / "in")
    warehouse.replace(tables.RAW_REQUESTS, make_raw_df(spark, [make_raw_row(1, None)]))
    rows = [(n, at("2025-01-01"), key) for n, key in enumerate(["1", "2", "x"])]
    make_df(spark, rows, schemas.RAW_ARRIVALS).write.parquet(input_path)
    main(["backfill", *warehouse_args])
    main(["stream", input_path, "--into", "feed-health", *warehouse_args])
    metric_columns = ["arrived_rows", "bad_key", "updates_to_history"]
    assert collect_sorted_rows(warehouse.read(FEED_HEALTH), *metric_columns) == [
        (3, 1, 1)
    ]
    main(["status-history", input_path, *warehouse_args])
    assert collect_sorted_rows(
        warehouse.read(maintenance.STATUS_HISTORY), "unique_key"
    ) == [(1,), (2,)]


def test_reconciles_export_within_date_range(spark, warehouse, tmp_path):
    created = at("2024-01-02")
    folder = tmp_path / "export"
    stored_rows = [
        make_raw_row(1, created),
        make_raw_row(2, created),
        make_raw_row(3, at("2023-01-01")),
    ]
    warehouse.replace(tables.RAW_REQUESTS, make_raw_df(spark, stored_rows))
    exported = map(
        export_record,
        [make_raw_row(1, created, at("2024-01-05")), make_raw_row(4, created)],
    )
    folder.mkdir()
    (folder / "fresh.csv").write_text("\n".join([EXPORT_HEADER, *exported]))
    warehouse_args = ["--warehouse", warehouse.root, "--name", warehouse.name]
    main(
        [
            "reconcile",
            str(folder),
            "--first",
            "2024-01-01",
            "--last",
            "2024-01-31",
            *warehouse_args,
        ]
    )
    assert collect_sorted_rows(
        warehouse.read(maintenance.EXPORT_FINDINGS), "unique_key", "finding"
    ) == [
        (1, "closing_differs"),
        (2, "only_stored"),
        (4, "only_export"),
    ]


def test_lists_query_and_writes_result(spark, data, tmp_path, capsys):
    main(["list"])
    assert "date_coverage: " in capsys.readouterr().out
    main(["query", "date_coverage", data, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).first().rows_cnt > 0


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
