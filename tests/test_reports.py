"""Check that each warehouse report matches the query of the same name over the source feeds."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from civitally.plans import forecasting
from civitally.plans.reports import REPORTS, publish_report
from civitally.queries.catalog import all_queries
from civitally.queries.warehouse_runs import build_backfilled_warehouse
from civitally.sources.dataset import read_table
from civitally.sources.payloads import with_parsed_payload
from civitally.storage import tables
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def published(spark, data):
    """Publish all reports concurrently, since each job is mostly idle on such small inputs."""
    warehouse = build_backfilled_warehouse(spark, data, marts=True)
    warehouse.replace(tables.RAW_REQUESTS, read_table(spark, data, "raw_requests"))
    payloads_df = with_parsed_payload(read_table(spark, data, "raw_payloads"))
    warehouse.replace(tables.RAW_PAYLOADS, payloads_df)
    forecasting.run_forecast(warehouse)
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(publish_report, warehouse, name) for name in REPORTS}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
def test_report(published, data, name):
    report_df = published[name].result()
    query = all_queries()[name]
    if query.sql:
        assert_matches_sql(report_df, query.sql, data)
    else:
        assert not report_df.isEmpty()
