"""Check each named query against its reference SQL, if any, on typical, edge-case and empty data."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starcast.plans.catalog import named_queries
from tests.compare import assert_matches_sql


def _collect_sql_statements() -> dict[str, str]:
    statements = {}
    for name, query in named_queries().items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name):
            statements[name] = getattr(
                importlib.import_module(module_name), name.upper(), None
            )
    return {name: sql for name, sql in statements.items() if sql}


SQL_STATEMENTS = _collect_sql_statements()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            named_queries()[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data_fixture): pool.submit(
            compare, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    named_queries()["user_means"](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:double>" in plan
    assert "IsNotNull(user_id)" in plan
    assert "LessThan(stars,Infinity)" in plan


def test_documentation_lists_every_query_with_its_summary():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in named_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in docs_text
