"""Revenue by time, region, category, product and seller.

A sale is an item with a matching order, regardless of order status. Its revenue is price plus freight.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    grouping_id,
    hour,
    lit,
    month,
    quarter,
    when,
    year,
)

from starloom.functions import ColumnOrName, codes, dates, money
from starloom.functions.orders import APPROVED_AT, PURCHASED_AT
from starloom.operators.aggregates import sum_where
from starloom.operators.dedup import top_per_key
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_running_totals
from starloom.schemas import TOTAL
from starloom.scratch import materialize
from starloom.warehouse.dimensions import build_date_spine, with_english_category

DAYS_PER_WEEK = 7
DAYS_IN_52_WEEKS = 364

# A seller gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked sellers.
ABC_LIMITS_PCT = {"A": 80, "B": 95}


def monthly_revenue_by_seller_region(
    items: DataFrame, orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute item count, order count and revenue per approval month and seller region."""
    regions = sellers.select(
        "seller_id", codes.state_region("seller_state").alias("region")
    )
    return (
        _aggregate_per_order(
            lookup_join(items, regions, "seller_id"),
            codes.coalesce_unknown("region").alias("region"),
        )
        .join(_get_approved_orders(orders), "order_id")
        .groupBy(year("day").alias("year"), month("day").alias("month"), "region")
        .agg(*_sales_aggregates())
    )


def monthly_revenue_from_star(
    sale_fact: DataFrame, date_dim: DataFrame, seller_dim: DataFrame
) -> DataFrame:
    """Compute the same report as ``monthly_revenue_by_seller_region`` from the star schema."""
    months = date_dim.select(col("date_key").alias("sale_date_key"), "year", "month")
    sales_with_month = lookup_join(sale_fact, months, "sale_date_key", "inner")
    return (
        lookup_join(
            sales_with_month, seller_dim.select("seller_key", "region"), "seller_key"
        )
        .groupBy("year", "month", codes.coalesce_unknown("region").alias("region"))
        .agg(
            count("*").alias("item_count"),
            count_distinct("order_key").alias("order_count"),
            money.total(money.item_revenue()).alias("revenue"),
        )
    )


def category_revenue_rollup(
    items: DataFrame, orders: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Roll up sales by category and quarter, with year and category subtotals and a grand total.

    Each order has one date, so order counts are additive within a category. To avoid double counting, the
    grand total counts each order under its first category only.
    """
    categorized = lookup_join(
        items, _get_product_categories(products, translations), "product_id"
    )
    order_category_sales = _aggregate_per_order(
        categorized, codes.coalesce_unknown("category").alias("category")
    ).join(_get_approved_orders(orders), "order_id")
    is_first_category = col("category") == F.min("category").over(
        Window.partitionBy("order_id")
    )
    quarterly_sales = (
        order_category_sales.withColumn("is_first", is_first_category)
        .groupBy("category", year("day").alias("year"), quarter("day").alias("quarter"))
        .agg(*_sales_aggregates(), count_if("is_first").alias("orders_once"))
    )
    level = codes.label(
        bit_count(grouping_id()),
        dict(enumerate(["quarter", "year", "category", "total"])),
    )
    return (
        quarterly_sales.rollup("category", "year", "quarter")
        .agg(
            level.alias("level"),
            F.sum("item_count").alias("item_count"),
            when(level == "total", F.sum("orders_once"))
            .otherwise(F.sum("order_count"))
            .alias("order_count"),
            money.total("revenue").alias("revenue"),
        )
        .select(
            "level",
            "category",
            "year",
            "quarter",
            "item_count",
            "order_count",
            "revenue",
        )
    )


def daily_revenue_trend(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day, year-to-date and prior-year (52-week lag) revenue for every calendar day."""
    daily_sales = (
        _aggregate_per_order(items)
        .join(_get_approved_orders(orders), "order_id")
        .groupBy("day")
        .agg(*_sales_aggregates())
    )
    lag_days = col("age")
    # Explode each day's totals to every date whose rolling window or prior-year lag includes that day.
    lookback_metrics = (
        daily_sales.withColumn(
            "age", explode(lit([*range(DAYS_PER_WEEK), DAYS_IN_52_WEEKS]))
        )
        .groupBy(date_add("day", lag_days).alias("full_date"))
        .agg(
            sum_where("order_count", lag_days == 0).alias("order_count"),
            money.total(when(lag_days == 0, col("revenue"))).alias("revenue"),
            money.total(when(lag_days < DAYS_PER_WEEK, col("revenue"))).alias(
                "revenue_7d"
            ),
            money.total(when(lag_days == DAYS_IN_52_WEEKS, col("revenue"))).alias(
                "year_before"
            ),
        )
    )
    ytd_window = Window.partitionBy(year("full_date")).orderBy("full_date")
    has_prior_year = dates.in_calendar(date_sub("full_date", DAYS_IN_52_WEEKS))
    return (
        build_date_spine(items.sparkSession)
        .join(lookback_metrics, "full_date", "left")
        .select(
            "full_date",
            *(
                money.coalesce_zero(name).alias(name)
                for name in ("order_count", "revenue", "revenue_7d")
            ),
            money.coalesce_zero(F.sum("revenue").over(ytd_window))
            .cast(TOTAL)
            .alias("revenue_ytd"),
            when(has_prior_year, money.coalesce_zero("year_before")).alias(
                "revenue_year_before"
            ),
        )
    )


def sales_by_day_type_and_hour(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sales by purchase hour for workdays, weekends and holidays, with each hour's share of orders."""
    day_type = (
        when(dates.is_holiday(PURCHASED_AT), "holiday")
        .when(dates.is_weekend(PURCHASED_AT), "weekend")
        .otherwise("workday")
    )
    return (
        _aggregate_per_order(items)
        .join(orders.filter(dates.in_calendar(PURCHASED_AT)), "order_id")
        .groupBy(day_type.alias("day_type"), hour(PURCHASED_AT).alias("purchase_hour"))
        .agg(*_sales_aggregates())
        .withColumn(
            "order_share",
            col("order_count")
            / F.sum("order_count").over(Window.partitionBy("day_type")),
        )
    )


def top_products_per_category(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` products by revenue per category and approval year, excluding unknown products."""
    approval_years = _get_approved_orders(orders).select(
        "order_id", year("day").alias("year")
    )
    yearly_sales = (
        lookup_join(items, approval_years, "order_id", "inner")
        .groupBy("year", "product_id")
        .agg(*_item_aggregates())
    )
    categorized = yearly_sales.join(
        _get_product_categories(products, translations), "product_id"
    )
    top_products = top_per_key(
        categorized,
        ["year", "category"],
        [desc("revenue"), asc("product_id")],
        top_n,
        "position",
    )
    return top_products.select(
        "year", "category", "position", "product_id", "item_count", "revenue"
    )


def seller_revenue_concentration(items: DataFrame) -> DataFrame:
    """Rank sellers with positive revenue in descending order, with cumulative shares and ABC classes."""
    revenues = (
        items.dropna(subset=["seller_id"])
        .groupBy("seller_id")
        .agg(*_item_aggregates())
        .drop("item_count")
    )
    sellers = materialize(revenues.filter(col("revenue") > 0), "seller-revenue")
    total_revenue = lit(sellers.agg(money.total("revenue")).first()[0])
    ranked = with_running_totals(
        sellers,
        [-col("revenue"), "seller_id"],
        {"position": lit(1), "cumulative": col("revenue")},
    )
    preceding_revenue = col("cumulative") - col("revenue")
    abc_class_exprs = (
        when(preceding_revenue * 100 < total_revenue * threshold_pct, name)
        for name, threshold_pct in ABC_LIMITS_PCT.items()
    )
    return ranked.select(
        "seller_id",
        "position",
        "revenue",
        (col("revenue") / total_revenue.cast("double")).alias("share"),
        (col("cumulative") / total_revenue.cast("double")).alias("cumulative_share"),
        coalesce(*abc_class_exprs, lit("C")).alias("abc_class"),
    )


def _get_approved_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(dates.in_calendar(APPROVED_AT)).select(
        "order_id", dates.to_calendar_date(APPROVED_AT).alias("day")
    )


def _get_product_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    translated = with_english_category(products, translations)
    return translated.select(
        "product_id", codes.coalesce_unknown("category_name_en").alias("category")
    )


def _item_aggregates() -> list[Column]:
    return [
        count("*").alias("item_count"),
        money.total(money.item_revenue()).alias("revenue"),
    ]


def _aggregate_per_order(items: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    return items.groupBy("order_id", *group_cols).agg(*_item_aggregates())


def _sales_aggregates() -> list[Column]:
    """Return aggregates over ``_aggregate_per_order`` output; each group must have at most one row per order."""
    return [
        F.sum("item_count").alias("item_count"),
        count("*").alias("order_count"),
        money.total("revenue").alias("revenue"),
    ]
