"""Compare named queries with their reference SQL on sample and edge-case data, and run all of them on empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future
from importlib import import_module
from importlib.util import find_spec

import pytest

from ridegauge.plans.catalog import get_named_queries
from ridegauge.sources.inputs import SCHEMAS
from tests import odd_city
from tests.compare import assert_matches_sql, run_cases_concurrently

QUERIES = get_named_queries()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if find_spec(module := f"{query.__module__}_sql")
    and (sql := getattr(import_module(module), name.upper(), None))
}
CASES = [(tables, name) for tables in ("sample", "odd") for name in STATEMENTS] + [
    ("empty", name) for name in QUERIES
]


@pytest.fixture(scope="module")
def outcomes(
    request, spark, data_root, odd_dir, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    empty_dir = tmp_path_factory.mktemp("empty")
    odd_city.write_tables(empty_dir, dict.fromkeys(SCHEMAS, []))
    data_dirs = {
        "sample": f"{data_root}/sf0.001",
        "odd": odd_dir,
        "empty": str(empty_dir),
    }

    def check_query(tables: str, name: str) -> None:
        result = QUERIES[name](spark, data_dirs[tables])
        if name in STATEMENTS:
            assert_matches_sql(
                result,
                STATEMENTS[name],
                data_dirs[tables],
                may_be_empty=tables == "empty",
            )
        else:
            assert result.collect() == []
        assert not re.search(
            "CartesianProduct|NestedLoop",
            result._jdf.queryExecution().executedPlan().toString(),
        )

    yield from run_cases_concurrently(request, check_query)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(outcomes, case):
    outcomes[case].result()


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
