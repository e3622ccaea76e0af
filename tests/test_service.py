"""Tests for API pagination and ingestion, using a fake service that needs no network."""

import json
import tracemalloc
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa

from civitally import schemas
from civitally.plans import end_to_end, forecasting, handover, service_loads
from civitally.session import BATCH_BYTES
from civitally.sources.service import (
    Endpoint,
    RecordedService,
    ReplayedService,
    _replay,
    http_get,
)
from civitally.storage import tables
from tests.comparison import collect_sorted_rows
from tests.failures import reopen_warehouse, stopped_at
from tests.sample_data import EXPORT_HEADER, at, export_record, make_df, make_raw_row
from tests.sample_service import DAYS, URL, service


def test_page_url_uses_half_open_date_range_and_stable_order():
    params = parse_qs(
        urlsplit(Endpoint("http://service.invalid/r?a=b").page_url(DAYS[0], 7)).query
    )
    assert params["$where"][0].split("'")[1::2] == [
        "2025-03-01T00:00:00",
        "2025-03-02T00:00:00",
    ]
    assert params["$order"] == ["created_date, unique_key"]
    assert (params["a"], params["$limit"], params["$offset"]) == (
        ["b"],
        ["50000"],
        ["7"],
    )


def test_http_get_returns_no_response_instead_of_raising(tmp_path):
    assert http_get((tmp_path / "missing").as_uri(), 1) == (None, None)


def test_retries_transient_errors_but_not_permanent_errors():
    def fetch_statuses(*status_codes):
        responses = iter(status_codes)
        endpoint = Endpoint(
            URL, transport=lambda *_: (next(responses), "[]"), retry_pauses=(0, 0)
        )
        return [status for _, status, _ in endpoint.answers(DAYS[0])]

    assert fetch_statuses(None, 429, 200) == [200]
    assert fetch_statuses(503, 503, 502, 200) == [502]
    assert fetch_statuses(403, 200) == [403]


def test_pagination_stops_at_first_partial_or_failed_page(spark):
    pages_df = service(spark, failing=DAYS[3:]).pages(DAYS)
    assert collect_sorted_rows(
        pages_df, "day(request_date)", "page_offset", "http_status"
    ) == [
        *[(1, 0, 200), (2, 0, 200), (2, 2, 200)],
        *[(3, 0, 200), (3, 2, 200), (3, 4, 200), (4, 0, 200), (4, 2, 503)],
    ]


def test_failed_fetch_is_reported_and_writes_nothing(spark, warehouse):
    report_df = service_loads.ingest_days(
        warehouse, service(spark, failing=DAYS[3:]), DAYS
    )
    assert collect_sorted_rows(report_df) == list(zip(DAYS, [0, 3, 4, 0], [0, 0, 0, 1]))
    assert warehouse.read(tables.RAW_REQUESTS).count() == 7


def test_capped_fetch_lands_one_page_and_audit_detects_truncation(
    spark, warehouse, caplog
):
    capped_service = service(spark, max_pages=1)
    report_df = service_loads.land_days(warehouse, capped_service, DAYS[:2])
    assert collect_sorted_rows(report_df) == [(DAYS[0], 0, 0), (DAYS[1], 2, 0)]
    assert "may lack records: 2025-03-02" in caplog.text
    assert service_loads.audit_service(warehouse, capped_service.pages(DAYS[:2])) == [
        DAYS[1]
    ]
    replayed_df = service_loads.replay_landing(warehouse)
    assert collect_sorted_rows(
        replayed_df, "file_name", "row_number_in_file", "created_date_str"
    ) == [
        ("API_20250302.json", 1, "03/02/2025 12:00:00 AM"),
        ("API_20250302.json", 2, "03/02/2025 01:00:00 AM"),
    ]


def test_build_from_service_resumes_and_backfills_failed_days(spark, warehouse):
    flaky_service = service(spark, failing=DAYS[3:])
    with stopped_at("append", tables.INGESTED_FETCHES):
        end_to_end.build_from_service(warehouse, flaky_service, DAYS)
    warehouse = reopen_warehouse(warehouse)
    end_to_end.build_from_service(warehouse, flaky_service, DAYS)
    columns = ["target_date", "total_requests"]
    assert collect_sorted_rows(warehouse.read(tables.DAILY_TOTALS), *columns) == list(
        zip(DAYS[1:], [3, 4])
    )

    end_to_end.build_from_service(warehouse, service(spark), DAYS)
    assert collect_sorted_rows(warehouse.read(tables.DAILY_TOTALS), *columns) == list(
        zip(DAYS[1:], [3, 4, 5])
    )
    assert warehouse.read(tables.RAW_REQUESTS).count() == 12
    assert warehouse.read(forecasting.FORECAST_RESULTS).count() == 14


def test_140_mb_page_is_fully_ingested_and_landed(spark, warehouse):
    record_expr = (
        """concat('{"unique_key":"', n, '","descriptor":"', repeat('x', 2800), '"}')"""
    )
    records_expr = (
        f"array_join(transform(sequence(id, 49998), n -> {record_expr}), ',')"
    )
    page_df = spark.range(1).selectExpr(
        *["id AS fetch_id", "id AS page_offset", "50000 AS page_limit"],
        *[f"DATE '{DAYS[0]}' AS request_date", "200 AS http_status"],
        f"concat('[', {records_expr}, ']') AS body",
    )
    for job in (service_loads.ingest_days, service_loads.land_days):
        assert collect_sorted_rows(job(warehouse, RecordedService(page_df), DAYS)) == [
            (DAYS[0], 49_999, 0)
        ]


def test_handover_paginates_like_live_run_and_resumes_after_failure(
    spark, warehouse, tmp_path
):
    def make_page(fetch_id, offset, limit, day, *records):
        body = json.dumps(
            [
                {"unique_key": key, "created_date": str(created)}
                for key, created in records
            ]
        )
        return fetch_id, offset, limit, day, 200, body

    day_1, day_2 = DAYS[:2]
    pages = [
        make_page(1, 0, 2, day_1, ("1", day_1), ("2", day_1)),
        make_page(1, 2, 1, day_2, (None, day_1)),
        make_page(1, 3, 5, day_1, ("3", day_2)),
        make_page(1, 8, 5, day_1, ("never asked for", day_1)),
        make_page(2, 0, 1, day_2, ("4", day_2)),
        make_page(3, 0, 9, day_2, ("5", day_1), ("3", day_2)),
    ]
    replayed_service = ReplayedService(make_df(spark, pages, schemas.SERVICE_PAGES))
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        f"{EXPORT_HEADER}\n{export_record(make_raw_row(1, at(str(day_1))))}"
    )
    for control_table in (tables.INGESTED_FETCHES, tables.LOADED_DAYS):
        with stopped_at("append", control_table):
            handover.hand_over(warehouse, str(export_dir), replayed_service, DAYS[:2])
    for _ in range(2):
        report_df = handover.hand_over(
            reopen_warehouse(warehouse), str(export_dir), replayed_service, DAYS[:2]
        )
        assert collect_sorted_rows(report_df) == [
            (day_1, 3, 0, 4, 2, 3),
            (day_2, 3, 1, 2, 2, 2),
        ]
    assert warehouse.read(tables.RAW_REQUESTS).count() == 7


def test_replay_does_not_hold_all_pages_or_parsed_records_in_memory():
    page_size, page_count = 5_000, 40
    body = json.dumps(
        [{"unique_key": str(n), "location": {}} for n in range(page_size)]
    )
    base_page = {
        "fetch_id": 1,
        "request_date": DAYS[0],
        "page_limit": page_size,
        "http_status": 200,
    }
    pages = [
        base_page | {"page_offset": n * page_size, "body": body}
        for n in range(page_count)
    ]
    batch = pa.RecordBatch.from_pylist(pages)
    tracemalloc.start()
    try:
        offsets = [
            response["page_offset"][0].as_py() for response in _replay(iter([batch]))
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert offsets == [n * page_size for n in range(page_count + 1)]
    assert peak_bytes < 6 * len(body)


def test_recorded_pages_are_replayed_in_size_limited_batches(spark, monkeypatch):
    def take_first_row_per_batch(batches):
        return (
            batch[:1].select(schemas.column_names(schemas.SERVICE_PAGES))
            for batch in batches
        )

    monkeypatch.setattr("civitally.sources.service._replay", take_first_row_per_batch)
    page_exprs = (
        "1L",
        "id",
        "1",
        f"date'{DAYS[0]}'",
        "200",
        f"repeat(' ', {BATCH_BYTES // 2})",
    )
    recorded_df = spark.newSession().range(12).selectExpr(*page_exprs)
    recorded_df = recorded_df.toDF(*schemas.column_names(schemas.SERVICE_PAGES))
    assert ReplayedService(recorded_df).pages(DAYS).count() >= 4
