"""Every query with a reference SQL statement returns the same rows as that statement does in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.samples import LARGE_DATA_CONF
from tillhouse.catalog import discover_queries
from tillhouse.session import temporary_settings
from tillhouse.sources.scratch import scratch_scope
from tillhouse.statements import has_sql_statement, statement

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_statement(name)]

# Maps each case to its input data fixture and Spark session config.
CASES = {
    "sample": ("data_dir", {}),
    "awkward": ("awkward_dir", {"spark.sql.session.timeZone": "Pacific/Chatham"}),
    "large_plans": ("awkward_dir", LARGE_DATA_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module")
def results(request, spark) -> dict[tuple[str, str], Future]:
    """Run the queries for all selected tests concurrently, since one small query leaves most cores idle."""

    def run_query(name: str, data_dir: str, conf: dict) -> pa.Table:
        session = spark.newSession()
        with temporary_settings(session, conf), scratch_scope():
            return QUERIES[name](session, data_dir).toArrow()

    futures = {}
    with ThreadPoolExecutor(6) as pool:
        for item in request.session.items:
            if "results" in item.fixturenames:
                name, case = item.callspec.params["name"], item.callspec.params["case"]
                fixture_name, conf = CASES[case]
                futures[name, case] = pool.submit(
                    run_query, name, request.getfixturevalue(fixture_name), conf
                )
    return futures


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, case):
    fixture_name, _ = CASES[case]
    assert_same_rows(
        results[name, case].result(),
        run_sql(request.getfixturevalue(fixture_name), statement(name)),
    )
