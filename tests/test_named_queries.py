"""Tests for named queries: parity with reference SQL, empty tables and physical plans."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from riskloom.plans.catalog import named_queries, load_reference_sql
from tests.awkward import EDGE_CASE_ROWS
from tests.comparing import assert_same_rows, get_physical_plan, run_sql
from tests.rows import add_file

QUERIES = named_queries()
SQL = load_reference_sql()


def run_cases_concurrently(
    request, spark, data_dir: str, test_name: str
) -> Iterator[dict[str, Future]]:
    """Run the selected cases of ``test_name`` in a thread pool, as small queries mostly wait."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    query_names: Iterable[str] = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    )
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_dir):
    yield from run_cases_concurrently(
        request, spark, awkward_dir, "test_query_equals_its_plain_sql"
    )


@pytest.fixture(scope="module")
def on_no_data(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in EDGE_CASE_ROWS:
        add_file(data_dir, table, [])
    yield from run_cases_concurrently(
        request, spark, str(data_dir), "test_query_copes_with_empty_tables"
    )


@pytest.mark.parametrize("name", SQL)
def test_query_equals_its_plain_sql(on_awkward_data, awkward_dir, name):
    expected = run_sql(awkward_dir, SQL[name])
    result, plan = on_awkward_data[name].result()
    assert len(expected) > 0
    assert_same_rows(result, expected)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_label_monitor_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, capsys
):
    QUERIES["delayed_label_monitor"](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(event_time" in plan and "IsNotNull(label)" in plan
    assert "struct<transaction_id:string,event_time:timestamp,label:smallint>" in plan


@pytest.mark.parametrize(
    "name",
    ["validate_transactions", "request_contract_violations", "score_reason_codes"],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_filters_do_not_duplicate_json_parsing(spark, small_dir):
    plan = get_physical_plan(QUERIES["topic_store_reconciliation"](spark, small_dir))
    assert plan.count("from_json") == 1
