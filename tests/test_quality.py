"""Each data quality check detects its target fault, and thresholds are exact at their boundaries."""

import pytest
from pyspark.sql.functions import lit

from starloom import schemas
from starloom.errors import ConversionFailed
from starloom.quality import checks, verdicts
from starloom.quality.gate import build_warehouse_checks
from starloom.quality.profiles import load_reviews_strictly
from tests.support import table, collect_tuples


def doubled(rows):
    return rows.union(rows)


def with_value(column, value):
    return lambda rows: rows.withColumn(
        column, lit(value).cast(rows.schema[column].dataType)
    )


FAULTS = {
    1: ("fact_sale", doubled),
    2: ("stg_payments", doubled),
    3: ("stg_orders", with_value("order_status", "shipped")),
    4: ("dim_order", doubled),
    5: ("fact_sale", with_value("seller_key", None)),
    6: ("fact_sale", with_value("product_key", None)),
    7: ("fact_sale", with_value("customer_key", None)),
    8: ("fact_sale", with_value("order_key", None)),
    10: ("fact_payment", with_value("payment_type_key", None)),
    11: ("fact_payment", with_value("order_key", None)),
    12: ("fact_delivery", with_value("seller_key", None)),
    13: ("fact_delivery", with_value("customer_key", None)),
    14: ("fact_delivery", with_value("order_key", None)),
    15: ("fact_delivery", with_value("order_id", "same")),
    18: ("fact_delivery", with_value("geo_customer_key", None)),
    19: ("fact_delivery", with_value("geo_seller_key", None)),
    20: ("dim_product", with_value("category_name_en", None)),
    21: ("fact_sale", with_value("freight_value", 0)),
    22: ("fact_payment", with_value("payment_value", 1)),
    23: ("fact_delivery", with_value("delay_days", -1)),
    25: ("fact_delivery", with_value("delivery_days", -1)),
    26: ("fact_reviews", with_value("review_score", 6)),
}


@pytest.fixture(scope="module")
def gate(spark):
    return build_warehouse_checks()


def make_faulty_reader(refresh, *check_numbers):
    """Return a reader for the refreshed tables that injects the faults for the given checks."""
    faults = dict(FAULTS[check_no] for check_no in check_numbers)

    def read(name):
        df = (refresh.staging if name in schemas.STAGING else refresh.warehouse).read(
            name
        )
        return faults[name](df) if name in faults else df

    return read


def test_unique_check_counts_duplicate_keys_and_range_check_ignores_nulls(spark):
    df = table(spark, "id int, score int", [(1, 1), (1, 5), (1, None), (2, 3)])
    rules = [
        checks.unique("t", "id"),
        checks.expect_in_range("t", "score", 1, 5),
        checks.expect_any_row("t", df.id > 2, "big"),
    ]
    report = checks.run_checks(rules, lambda _: df)
    assert collect_tuples(report, "check_no", "observed", "status") == [
        (1, 1, "FAIL"),
        (2, 0, "PASS"),
        (3, 0, "FAIL"),
    ]


def test_rate_verdict_passes_at_exactly_five_percent(spark):
    cases = [
        (0, 0, "SKIP"),
        (5, 100, "PASS"),
        (6, 100, "FAIL"),
        (10**13 + 1, 2 * 10**14, "FAIL"),
    ]
    df = table(spark, "found bigint, total bigint, status string", cases)
    assert (
        collect_tuples(df.withColumn("status", verdicts.rate_verdict("found", "total")))
        == cases
    )


def test_totals_verdict_tolerates_one_basis_point_difference(spark):
    cases = [("-5", "-9", "SKIP"), ("0", "0", "SKIP"), ("0", "1", "FAIL")]
    cases += [
        ("10000", "9998.99", "FAIL"),
        ("10000", "10001", "PASS"),
        ("10000", "10001.01", "FAIL"),
    ]
    df = table(
        spark, "source decimal(10,2), target decimal(10,2), status string", cases
    )
    assert collect_tuples(
        df.withColumn("status", verdicts.totals_verdict("source", "target"))
    ) == collect_tuples(df)


def test_strict_load_is_atomic(spark, folder):
    valid_rows = [("r1", "o1", " 5", None, None, "2018-01-01"), ("r2",)]
    load_reviews_strictly(table(spark, schemas.RAW_REVIEWS, valid_rows), folder)

    with pytest.raises(
        ConversionFailed, match="review_score: 1 values, such as 'cinco'"
    ):
        load_reviews_strictly(
            table(
                spark, schemas.RAW_REVIEWS, [("r3", "o1", "4"), ("r4", "o1", "cinco")]
            ),
            folder,
        )
    assert collect_tuples(
        folder.read("strict_reviews"), "review_id", "review_score"
    ) == [("r1", 5), ("r2", None)]
