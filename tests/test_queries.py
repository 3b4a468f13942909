"""Every catalog query runs on generated, hand-written and empty tables, and matches its reference SQL."""

from concurrent.futures import wait
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from starloom import catalog
from tests.events import event_log
from tests.support import (
    assert_same_table,
    run_sql,
    get_selected_param_values,
    submit_queries,
)

QUERIES = catalog.get_all_queries()

# These queries have no single exact result. Other modules test their bounds, properties and accuracy.
WITHOUT_SQL = {
    "approx_delivery_quantiles",
    "approx_distinct_buyers",
    "approx_heavy_hitters",
    "classify_negative_reviews",
    "clean_geolocation",
    "forecast_daily_orders",
    "impute_product_category",
    "predict_delivery_days",
    "predict_late_delivery",
    "recommend_products",
    "review_complaint_topics",
    "sample_orders_consistent",
    "zip_robust_position",
}


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__.rpartition('.')[0]}.sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run(request, spark, source_dir, tmp_path_factory):
    """Run the selected queries and return their completed futures and the Spark event log."""
    names = get_selected_param_values(request, "name")
    with event_log(spark, tmp_path_factory.mktemp("events")) as log:
        futures = submit_queries(
            spark,
            {name: query for name, query in QUERIES.items() if name in names},
            source_dir,
        )
        wait(futures.values())
    return futures, log


def test_only_queries_without_exact_results_lack_reference_sql():
    assert {name for name in QUERIES if get_reference_sql(name) is None} == WITHOUT_SQL


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(name, source_dir, run):
    futures, _ = run
    actual = futures[name].result()
    if name not in WITHOUT_SQL:
        assert_same_table(actual, run_sql(source_dir, get_reference_sql(name)))


def test_executed_plans_have_no_unscalable_operators(run):
    _, log = run
    assert log.unscalable_steps() == []


def test_event_log_detects_unscalable_operators_in_table_write(spark, folder, tmp_path):
    with event_log(spark, tmp_path) as log:
        pairs = spark.range(3).crossJoin(spark.range(3).toDF("other"))
        folder.replace(
            "pairs", pairs.withColumn("number", row_number().over(Window.orderBy("id")))
        )
    assert sorted(step.split()[0] for step in log.unscalable_steps()) == [
        "BroadcastNestedLoopJoin",
        "Sort",
    ]
