"""Compare cleansing, dimension and fact outputs with hand-computed rows."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count, count_if, lit

from starloom import schemas
from starloom.reports import queries as reports
from starloom.sources.tables import TableFolder, read_table
from starloom.steps import groups
from starloom.steps.columns import delivered_orders
from starloom.warehouse import cleansing, dimensions, queries, star
from tests.events import event_log
from tests.marketplace import LONG_ID, EDGE_CASE_TABLES, write_tables
from tests.support import get_physical_plan, table, collect_tuples


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir, tmp_path_factory):
    folder = TableFolder(spark, str(tmp_path_factory.mktemp("warehouse")))
    star.build_tables(
        star.TABLE_SPECS,
        star.create_staging_reader(TableFolder(spark, odd_dir)),
        folder,
    )
    return folder


def collect_order_rows(warehouse, table_name, order_id, *columns):
    return collect_tuples(
        warehouse.read(table_name).filter(col("order_id") == order_id), *columns
    )


def test_tables_are_built_in_dependency_order():
    built_tables = set(schemas.STAGING)
    for layer in star.BUILD_LAYERS:
        assert all(set(star.TABLE_SPECS[name].inputs) <= built_tables for name in layer)
        built_tables.update(layer)
    assert built_tables == {*schemas.STAGING, *schemas.WAREHOUSE}


def test_stored_schemas_match_declared_schemas(warehouse):
    assert {
        name: warehouse.read_as_stored(name).schema for name in warehouse.names()
    } == schemas.WAREHOUSE


def test_dim_date_attributes_and_day_counts(warehouse):
    dim_date = warehouse.read("dim_date")
    assert collect_tuples(dim_date)[366] == (
        date(2017, 1, 1),
        20170101,
        1,
        7,
        1,
        1,
        2017,
        True,
        True,
    )
    day_counts = dim_date.agg(
        count("*"), count_if("is_weekend"), count_if("is_holiday_brazil")
    )
    assert collect_tuples(day_counts) == [(1096, 314, 24)]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_clean_geolocation_keeps_one_input_row_per_zip_and_is_idempotent_and_deterministic(
    request, spark, tables
):
    points = read_table(spark, request.getfixturevalue(tables), "raw_geo")
    cleansed_df = cleansing.clean_geolocation(points)
    cleansed_rows = collect_tuples(cleansed_df)
    raw_rows = collect_tuples(points)

    assert [row[0] for row in cleansed_rows] == sorted(
        {row[0] for row in raw_rows} - {None}
    )
    assert set(cleansed_rows) <= set(raw_rows)
    assert collect_tuples(cleansing.clean_geolocation(cleansed_df)) == cleansed_rows
    assert (
        collect_tuples(
            cleansing.clean_geolocation(points.repartition(3, "geolocation_lat"))
        )
        == cleansed_rows
    )


def test_invalid_latest_answer_drops_review_and_malformed_timestamp_ranks_latest(
    spark, odd_dir, folder
):
    result_df = queries.clean_reviews_latest(spark, odd_dir, folder.root)
    latest_comments = dict(
        collect_tuples(result_df, "review_id", "review_comment_message")
    )
    assert "r2" not in latest_comments
    assert latest_comments["r4"] == "chegou quebrado 😠"
    assert collect_tuples(folder.read("review_id_collisions")) == [(LONG_ID, 2)]


def test_dimension_deduplicates_by_natural_key(spark):
    customers = table(
        spark,
        schemas.CUSTOMERS,
        [("b", "2"), ("a", None), ("a", "9"), ("a", "1"), ("b", "2")],
    )
    dim_customer = dimensions.dim_customer(customers)
    assert collect_tuples(
        dim_customer, "customer_key", "customer_id", "customer_unique_id"
    ) == [(1, "a", "1"), (2, "b", "2")]


def test_duplicate_parent_rows_do_not_fan_out_sales(spark, odd_dir, warehouse, folder):
    read_staging = star.create_staging_reader(TableFolder(spark, odd_dir))

    def read_with_duplicate_parents(name):
        return (
            read_staging(name)
            if name == "stg_items"
            else read_staging(name).union(read_staging(name))
        )

    star.build_tables(["fact_sale"], read_with_duplicate_parents, folder)
    assert collect_tuples(folder.read("fact_sale")) == collect_tuples(
        warehouse.read("fact_sale")
    )


def test_city_mode_counts_spellings_separately_and_breaks_ties_by_min_value(spark):
    cities = [("1", city) for city in ["Rio", "Rio", "rio", "rio", "Bel", "Bel", "Bel"]]
    cities += [("2", city) for city in ["b", "a", None, None]]
    points = table(
        spark, schemas.GEO, [(zip_code, 0.0, 0.0, city) for zip_code, city in cities]
    )
    assert collect_tuples(
        dimensions.dim_geolocation(points), "zip_code_prefix", "city"
    ) == [("1", "bel"), ("2", "a")]


def test_untranslated_categories_fall_back_to_original_name(spark, odd_dir, warehouse):
    translations = dict(
        collect_tuples(
            warehouse.read("dim_product"), "category_name_pt", "category_name_en"
        )
    )
    assert translations == {"livros": "print", "revistas": "print"} | {
        pt: pt for pt in ("sem_nome", "LIVROS", None)
    }
    untranslated_df = dimensions.dim_product(read_table(spark, odd_dir, "src_products"))
    assert all(
        pt == en
        for pt, en in collect_tuples(
            untranslated_df, "category_name_pt", "category_name_en"
        )
    )


def test_order_without_items_has_null_item_count(warehouse):
    assert collect_order_rows(
        warehouse, "dim_order", "o3", "item_count", "approved_date_key"
    ) == [(None, None)]


def test_fact_sale_uses_approval_date_and_purchase_hour(warehouse):
    assert (
        collect_order_rows(
            warehouse, "fact_sale", "o2", "sale_date_key", "purchase_hour"
        )
        == [(20160101, 23)] * 2
    )
    assert collect_order_rows(
        warehouse, "fact_sale", "lost", "order_key", "seller_key", "price"
    ) == [(None, 2, Decimal(100))]


def test_items_and_payments_do_not_fan_out(warehouse):
    assert collect_order_rows(warehouse, "fact_sale", "o1", "order_item_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_order_rows(
        warehouse, "fact_payment", "o1", "payment_sequential"
    ) == [(1,), (2,)]


def test_multi_seller_delivery_uses_min_seller_and_total_freight(warehouse):
    columns = (
        "seller_key",
        "freight_value",
        "avg_weight_g",
        "processing_days",
        "is_late",
        "delay_days",
    )
    assert collect_order_rows(warehouse, "fact_delivery", "o1", *columns) == [
        (2, Decimal("11.50"), 400 / 3, -1, True, 0)
    ]


def test_standalone_fact_build_joins_current_rows_of_stored_dimension(
    spark, odd_dir, warehouse, folder
):
    current_sellers = warehouse.read("dim_seller").withColumn(
        "seller_key", col("seller_key") + 100
    )
    folder.replace(
        "dim_seller",
        current_sellers.union(
            warehouse.read("dim_seller").withColumn("is_current", lit(False))
        ),
    )
    queries.fact_sale(spark, odd_dir, folder.root)
    assert collect_order_rows(
        folder, "fact_sale", "o1", "order_item_id", "seller_key"
    ) == [(1, 103), (2, 102), (3, 102)]


@pytest.mark.parametrize(
    "name, date_key",
    [("fact_sale", "sale_date_key"), ("fact_payment", "payment_date_key")],
)
def test_rebuilt_fact_derives_date_key_from_source_orders_not_stored_dimension(
    spark, warehouse, folder, tmp_path, name, date_key
):
    folder.replace(
        "dim_order", warehouse.read("dim_order").filter(col("order_id") != "o2")
    )
    updated_orders = [
        (order_id, "c1", None, "2018-03-03", "2018-03-04") for order_id in ("o1", "o2")
    ]
    source_dir = write_tables(
        tmp_path / "sources", EDGE_CASE_TABLES | {"src_orders": updated_orders}
    )

    getattr(queries, name)(spark, source_dir, folder.root)

    assert set(collect_order_rows(folder, name, "o1", "order_key", date_key)) == {
        (2, 20180304)
    }
    assert set(collect_order_rows(folder, name, "o2", "order_key", date_key)) == {
        (None, 20180304)
    }


def test_surrogate_key_assignment_scans_source_at_most_three_times(
    spark, sample_dir, tmp_path
):
    with event_log(spark, tmp_path) as log:
        result_df = queries.dim_customer(spark, sample_dir)
    assert log.rows_read <= 3 * result_df.count()


@pytest.mark.parametrize("query", [groups.zip_centroids, groups.zip_states])
def test_simple_aggregation_shuffles_once(spark, odd_dir, query):
    assert get_physical_plan(query(spark, odd_dir)).count("Exchange") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    assert "EqualNullSafe(order_status,delivered)" in get_physical_plan(
        delivered_orders(spark, odd_dir)
    )
    plan = get_physical_plan(reports.monthly_revenue_by_seller_region(spark, odd_dir))
    assert "GreaterThanOrEqual(order_approved_at,2016-01-01T00:00)" in plan
    assert "ReadSchema: struct<order_id:string,order_approved_at:timestamp_ntz>" in plan
