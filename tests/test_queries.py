"""Tests that validate each catalog query against its expected columns and reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_columns, assert_tables_equal, run_sql, watched
from tierhouse import catalog
from tierhouse.plans.customers.sql import CURRENT_CUSTOMER_ATTRIBUTES
from tierhouse.storage.lake import published

QUERIES = catalog.queries()
# These trigger hundreds of Spark jobs even on tiny tables. `test_models` runs them and checks their columns.
BOOSTED_MODEL_QUERIES = ("card_fraud_model", "card_fraud_feature_importance")


def get_reference_sql(name):
    module = importlib.import_module(
        QUERIES[name].__module__.removesuffix("queries") + "sql"
    )
    return getattr(module, name.upper(), None)


@pytest.fixture(scope="module")
def runs(request, spark, small_data):
    """Run the selected queries and return their futures and the recorded Spark activity.

    Queries run concurrently because a single query leaves cores idle on such a small dataset.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, small_data)
        return result_df, result_df.toArrow()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query
    ]
    with watched(spark) as activity, ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in selected_names}
    return futures, activity


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in BOOSTED_MODEL_QUERIES]
)
def test_query(runs, small_data, name):
    result_df, arrow_table = runs[0][name].result()
    assert_columns(result_df, name, __file__)
    if sql := get_reference_sql(name):
        assert_tables_equal(arrow_table, run_sql(small_data, sql))


def test_queries_avoid_cross_joins_and_row_wise_python_udfs(runs):
    futures, activity = runs
    assert len(activity.plans) >= len(futures) and not activity.slow_operators()


def test_slow_operator_is_detected_upstream_of_published_table(spark):
    with watched(spark) as activity:
        published("pairs", spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert activity.slow_operators() and activity.rows_written == 4


def test_current_customers_have_unique_surrogate_keys(spark, small_data):
    dimension = QUERIES["customer_dim_current"](spark, small_data).toArrow()
    assert len(dimension["customer_sk"].drop_null().unique()) == len(dimension)
    assert_tables_equal(
        dimension.drop_columns("customer_sk"),
        run_sql(small_data, CURRENT_CUSTOMER_ATTRIBUTES),
    )
