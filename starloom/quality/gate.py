"""Data quality gate: the 26 checks that validate the warehouse after a refresh."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from starloom import schemas
from starloom.functions.money import item_revenue
from starloom.functions.orders import is_delivered
from starloom.functions.reviews import HIGHEST_SCORE, LOWEST_SCORE
from starloom.quality import checks
from starloom.sources.tables import TableFolder
from starloom.warehouse.inferred import read_without_placeholders


def build_warehouse_checks() -> list[checks.Check]:
    """Return the checks in check-number order. Append new checks at the end, as alerts refer to them by number."""
    sale = "fact_sale"
    payment = "fact_payment"
    delivery = "fact_delivery"
    reviews = "fact_reviews"
    return [
        checks.expect_same_row_count(sale, "stg_items"),
        checks.expect_same_row_count(payment, "stg_payments"),
        checks.expect_same_row_count(delivery, "stg_orders", is_delivered()),
        checks.expect_same_row_count("dim_order", "stg_orders"),
        *(
            checks.not_null(sale, key)
            for key in ("seller_key", "product_key", "customer_key", "order_key")
        ),
        checks.profile(sale, isnull("sale_date_key"), "sales without an approval date"),
        *(checks.not_null(payment, key) for key in ("payment_type_key", "order_key")),
        *(
            checks.not_null(delivery, key)
            for key in ("seller_key", "customer_key", "order_key")
        ),
        checks.unique(delivery, "order_id"),
        checks.profile(
            reviews, isnull("customer_key"), "reviews without a known customer"
        ),
        checks.profile(reviews, isnull("order_key"), "reviews without a known order"),
        *(
            checks.null_rate(delivery, key)
            for key in ("geo_customer_key", "geo_seller_key")
        ),
        checks.null_rate("dim_product", "category_name_en"),
        checks.expect_same_total(sale, "stg_items", item_revenue()),
        checks.expect_same_total(payment, "stg_payments", "payment_value"),
        checks.expect_in_range(delivery, "delay_days", 0),
        checks.profile(delivery, col("delivery_days") == 0, "deliveries within a day"),
        checks.expect_in_range(delivery, "delivery_days", 0),
        checks.expect_in_range(reviews, "review_score", LOWEST_SCORE, HIGHEST_SCORE),
    ]


def validation_report(staging: TableFolder, warehouse: TableFolder) -> DataFrame:
    """Run all checks against the written tables, excluding inferred members."""

    def read_table(table: str) -> DataFrame:
        return (
            staging.read(table)
            if table in schemas.STAGING
            else read_without_placeholders(table, warehouse)
        )

    return checks.run_checks(build_warehouse_checks(), read_table)
