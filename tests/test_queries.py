"""Check every query against its reference SQL, on data with added edge cases and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from civitally.queries.catalog import all_queries
from tests.comparison import assert_matches_sql
from tests.plans import assert_scalable, guarded_plans
from tests.sample_data import generate_edge_case_tables, write_data_folder

QUERIES = all_queries()


def check(spark, name, folder):
    query = QUERIES[name]
    result_df = query.run(spark, folder)
    assert_scalable(result_df)
    if query.sql:
        assert_matches_sql(result_df, query.sql, folder)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark, data, tmp_path_factory):
    """Run the selected checks concurrently, since each is mostly idle on such small inputs."""
    folders = {
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), data
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty"), {}),
    }
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    with guarded_plans(spark), ThreadPoolExecutor(6) as pool:
        yield {
            (name, dataset): pool.submit(check, spark, name, folders[dataset])
            for name, dataset in ((case["name"], case["tables"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query(checks, name, tables):
    checks[name, tables].result()
