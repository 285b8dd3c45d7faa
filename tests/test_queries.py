"""Run every query on sample, edge-case and empty snapshots, comparing with any reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tallyhouse.execution import scratch_scope
from tallyhouse.queries.catalog import all_queries
from tallyhouse.queries.expected_sql import load_expected_sql
from tallyhouse.session import temporary_settings
from tests.awkward_snapshot import write_edge_case_snapshot
from tests.support import LARGE_DATA_CONF, assert_matches_sql, write_snapshot

QUERIES = all_queries()
SQL_QUERY_NAMES = {
    entry.name.removesuffix(".sql")
    for entry in files("tallyhouse.queries").joinpath("sql").iterdir()
    if entry.is_file()
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def kind(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def snapshot(spark, kind, data_dir, tmp_path_factory):
    if kind == "sample":
        return data_dir / "sf0.01"
    snapshot_dir = tmp_path_factory.mktemp(kind)
    if kind == "awkward":
        write_edge_case_snapshot(snapshot_dir)
    else:
        write_snapshot(snapshot_dir, {})
    return snapshot_dir


@pytest.fixture(scope="module")
def results(request, spark, kind, snapshot):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str):
        with scratch_scope():
            return QUERIES[name](spark, str(snapshot)).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [case["name"] for case in cases if case["kind"] == kind]
    settings = LARGE_DATA_CONF if kind == "awkward" else {}
    with temporary_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query(results, snapshot, kind, name):
    result = results[name].result()
    if kind != "empty":
        assert result.num_rows > 0
    if name in SQL_QUERY_NAMES:
        assert_matches_sql(result, load_expected_sql(name), snapshot)
