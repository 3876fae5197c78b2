"""Check each query against its reference SQL, if it has any."""

import inspect

import pytest

from footfall.queries import discover_queries
from tests.support import assert_matches_sql, physical_plan


def _queries_with_reference_sql():
    for name, query in discover_queries().items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


def test_every_reference_sql_has_matching_query():
    queries = discover_queries()
    names = {
        name for query in queries.values() for name in vars(inspect.getmodule(query))
    }
    assert {
        name.removesuffix("_SQL").lower() for name in names if name.endswith("_SQL")
    } <= set(queries)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), list(_queries_with_reference_sql()))
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    assert_matches_sql(result, data_dir, sql)
    plan = physical_plan(result)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]
