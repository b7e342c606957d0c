"""Compare each query's results with its DuckDB reference SQL, where available.

Comparisons run on sample, edge-case and empty tables.
"""

import importlib
import importlib.util

import pytest

from clickmere.errors import NoTrainingData
from clickmere.plans import hosted, models
from clickmere.plans.catalog import named_queries
from tests.comparison import assert_same_rows, run_sql, running_ahead
from tests.odd_tables import EdgeCaseTableGenerator, forest_nodes, write_tables


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


OFFLINE_QUERIES = [
    q for q in named_queries().values() if q.__module__ != hosted.__name__
]
QUERIES_WITH_SQL = [query for query in OFFLINE_QUERIES if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [
    query for query in OFFLINE_QUERIES if not get_reference_sql(query)
]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    return {
        "sample": data_dir,
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(1).tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), {"forest_nodes": forest_nodes()}
        ),
    }


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    def run_query(query, tables):
        return query(spark, folders[tables]).toArrow()

    with running_ahead(request, run_query) as get_result:
        yield get_result


def test_most_queries_have_reference_sql():
    assert len(QUERIES_WITH_SQL) >= 0.8 * len(named_queries())


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result_of, folders, query, tables):
    expected = run_sql(get_reference_sql(query), folders[tables])
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(result_of(query=query, tables=tables), expected)


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_rows_only_for_nonempty_input(
    result_of, query, tables
):
    if tables == "empty" and query in (
        models.forest_train_register,
        models.topic_to_gold_workflow,
    ):
        with pytest.raises(NoTrainingData):
            result_of(query=query, tables=tables)
    else:
        assert (result_of(query=query, tables=tables).num_rows > 0) == (tables == "odd")
