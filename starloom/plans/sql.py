"""DuckDB SQL reference queries for the end-to-end job reports, used by the tests."""

from starloom.functions import sql
from starloom.schemas import SOURCES
from starloom.sources.sql import CSV_ERROR_BUDGET, PARSED_RECORDS, loaded_rows
from starloom.warehouse.sql import (
    CLEAN_REVIEWS_LATEST,
    ORDER_ITEM_AGGREGATES,
    STAR_SCHEMA_CTES,
)

BOOTSTRAP_SOURCES = f"""
WITH parsed AS ({PARSED_RECORDS}), raw_reviews AS ({loaded_rows("reviews")}), loads AS (
    SELECT layout, count(file_name) AS files, count(*) FILTER (NOT accepted) AS rejected_files,
        coalesce(sum(bad_records), 0)::BIGINT AS bad_records, coalesce(sum(loaded_rows), 0)::BIGINT AS loaded_rows
    FROM (SELECT unnest([{sql.format_string_list(SOURCES)}]) AS layout) LEFT JOIN ({CSV_ERROR_BUDGET}) USING (layout)
    GROUP BY 1
)
SELECT *, CASE layout
    WHEN 'geo' THEN (SELECT count(DISTINCT geolocation_zip_code_prefix) FROM ({loaded_rows("geo")}))
    WHEN 'reviews' THEN (SELECT count(*) FROM ({CLEAN_REVIEWS_LATEST}))
    ELSE loaded_rows END AS table_rows
FROM loads"""

STAGE_ALL_SOURCES = f"""
SELECT 'stg_customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_ids,
    count(*) FILTER (customer_zip_code_prefix LIKE '0%') AS leading_zero_zips FROM src_customers
UNION ALL SELECT 'stg_sellers', count(*), count(DISTINCT seller_id),
    count(*) FILTER (seller_zip_code_prefix LIKE '0%') FROM src_sellers
UNION ALL SELECT 'stg_products', count(*), count(DISTINCT product_id), NULL FROM src_products
UNION ALL SELECT 'stg_categories', count(*), count(DISTINCT product_category_name), NULL FROM src_categories
UNION ALL SELECT 'stg_orders', count(*), count(DISTINCT order_id), NULL FROM src_orders
UNION ALL SELECT 'stg_items', count(*), count(DISTINCT order_id), NULL FROM src_items
UNION ALL SELECT 'stg_payments', count(*), count(DISTINCT order_id), NULL FROM src_payments
UNION ALL SELECT 'stg_reviews', count(*), count(DISTINCT review_id), NULL FROM ({CLEAN_REVIEWS_LATEST})
UNION ALL SELECT 'stg_geo', count(zip), count(zip), count(*) FILTER (zip LIKE '0%')
    FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip FROM raw_geo)"""


def _violation_check_sql(kind: str, table: str, condition: str, check_name: str) -> str:
    return f"'{kind}', '{check_name}', '{table}', count(*) FILTER ({condition}), count(*), 0 FROM {table}"


def _not_null_checks_sql(table: str, *dimensions: str) -> list[str]:
    return [
        _violation_check_sql(
            "not_null", table, f"{name}_key IS NULL", f"{name}_key is never null"
        )
        for name in dimensions
    ]


def _null_rate_check_sql(table: str, column: str) -> str:
    return _violation_check_sql(
        "null_rate", table, f"{column} IS NULL", f"{column} is at most 5% null"
    )


def _row_count_check_sql(table: str, layout: str, condition: str = "true") -> str:
    count_diff = (
        f"abs(count(*) - (SELECT count(*) FROM src_{layout} WHERE {condition}))"
    )
    return f"'row_count', 'row count matches stg_{layout}', '{table}', {count_diff}, count(*), 0 FROM {table}"


def _total(table: str, layout: str, amount: str) -> str:
    totals_sql = f"SELECT {sql.total(amount)} AS actual, (SELECT {sql.total(amount)} FROM src_{layout}) AS due FROM {table}"
    return f"'total', 'money total matches stg_{layout}', '{table}', abs(actual - due), due, actual FROM ({totals_sql})"


_CHECKS = [
    _row_count_check_sql("fact_sale", "items"),
    _row_count_check_sql("fact_payment", "payments"),
    _row_count_check_sql("fact_delivery", "orders", sql.IS_DELIVERED),
    _row_count_check_sql("dim_order", "orders"),
    *_not_null_checks_sql("fact_sale", "seller", "product", "customer", "order"),
    _violation_check_sql(
        "profile",
        "fact_sale",
        "sale_date_key IS NULL",
        "sales without an approval date",
    ),
    *_not_null_checks_sql("fact_payment", "payment_type", "order"),
    *_not_null_checks_sql("fact_delivery", "seller", "customer", "order"),
    """'unique', 'order_id is unique', 'fact_delivery', count(*) FILTER (copies > 1), coalesce(sum(copies), 0), 0
    FROM (SELECT count(*) AS copies FROM fact_delivery GROUP BY order_id)""",
    _violation_check_sql(
        "profile",
        "fact_reviews",
        "customer_key IS NULL",
        "reviews without a known customer",
    ),
    _violation_check_sql(
        "profile", "fact_reviews", "order_key IS NULL", "reviews without a known order"
    ),
    _null_rate_check_sql("fact_delivery", "geo_customer_key"),
    _null_rate_check_sql("fact_delivery", "geo_seller_key"),
    _null_rate_check_sql("dim_product", "category_name_en"),
    _total("fact_sale", "items", "price + freight_value"),
    _total("fact_payment", "payments", "payment_value"),
    _violation_check_sql(
        "range", "fact_delivery", "delay_days < 0", "delay_days is at least 0"
    ),
    _violation_check_sql(
        "profile", "fact_delivery", "delivery_days = 0", "deliveries within a day"
    ),
    _violation_check_sql(
        "range", "fact_delivery", "delivery_days < 0", "delivery_days is at least 0"
    ),
    _violation_check_sql(
        "range",
        "fact_reviews",
        "review_score < 1 OR review_score > 5",
        "review_score is from 1 to 5",
    ),
]
_CHECK_METRICS = " UNION ALL ".join(
    f"SELECT {check_no}, {check}" for check_no, check in enumerate(_CHECKS, start=1)
)

CHECKS_BY_KIND = f"""
WITH {STAR_SCHEMA_CTES}, measured (check_no, kind, check_name, table_name, observed, total, actual) AS ({_CHECK_METRICS})
SELECT kind, check_no, check_name, table_name, observed::DECIMAL(20, 2) AS observed, total::DECIMAL(20, 2) AS total,
    CASE WHEN kind = 'profile' THEN 'INFO'
        WHEN kind IN ('null_rate', 'total') AND total <= 0 THEN if(actual > 0, 'FAIL', 'SKIP')
        WHEN observed > total * CASE kind WHEN 'null_rate' THEN 0.05 WHEN 'total' THEN 0.0001 ELSE 0 END THEN 'FAIL'
        ELSE 'PASS' END AS status
FROM measured"""

VALIDATE_WAREHOUSE = f"SELECT * EXCLUDE (kind) FROM ({CHECKS_BY_KIND})"

REFRESH_WAREHOUSE = f"""
WITH {STAR_SCHEMA_CTES}, figures (table_name, row_count, max_key, unresolved_rows, amount) AS (
    SELECT 'dim_date', count(*), NULL, 0, NULL FROM ({sql.CALENDAR})
    UNION ALL SELECT 'dim_customer', count(*), max(customer_key), 0, NULL FROM dim_customer
    UNION ALL SELECT 'dim_seller', count(*), max(seller_key), 0, NULL FROM dim_seller
    UNION ALL SELECT 'dim_product', count(*), max(product_key), 0, NULL FROM dim_product
    UNION ALL SELECT 'dim_geolocation', count(*), max(geo_key), 0, NULL FROM dim_geolocation
    UNION ALL SELECT 'dim_paymenttype', count(*), max(payment_type_key), 0, NULL FROM dim_paymenttype
    UNION ALL SELECT 'dim_orderstatus', count(*), max(status_key), 0, NULL FROM dim_orderstatus
    UNION ALL SELECT 'dim_order', count(*), max(order_key), count(*) - count(customer_key + order_status_key), NULL
        FROM dim_order
    UNION ALL SELECT 'fact_sale', count(*), max(sale_sk),
        count(*) - count(customer_key + seller_key + product_key + order_key), {sql.REVENUE} FROM fact_sale
    UNION ALL SELECT 'fact_payment', count(*), max(payment_sk), count(*) - count(payment_type_key + order_key),
        {sql.total("payment_value")} FROM fact_payment
    UNION ALL SELECT 'fact_delivery', count(*), max(delivery_sk),
        count(*) - count(seller_key + customer_key + order_key + geo_customer_key + geo_seller_key),
        {sql.total("freight_value")} FROM fact_delivery
    UNION ALL SELECT 'fact_reviews', count(*), max(review_sk), count(*) - count(customer_key + order_key), NULL
        FROM fact_reviews
), failures AS (SELECT table_name, count(*) AS failed FROM ({VALIDATE_WAREHOUSE}) WHERE status = 'FAIL' GROUP BY 1)
SELECT figures.*, coalesce(failed, 0) AS failed_checks FROM figures LEFT JOIN failures USING (table_name)"""

ALL_TABLES = f"FROM ({REFRESH_WAREHOUSE}) UNION ALL BY NAME SELECT table_name, row_count FROM ({STAGE_ALL_SOURCES})"


def _deduplicated_source_cte(layout: str) -> str:
    source = SOURCES[layout]
    if source.table.startswith("raw_"):
        return f"{source.table} AS MATERIALIZED ({loaded_rows(layout)})"
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in source.key + source.mandatory
    )
    order_by = ", ".join(f"{name} NULLS LAST" for name in source.schema.names)
    return f"""{source.table} AS MATERIALIZED (
    FROM ({loaded_rows(layout)}) WHERE {not_null_condition}
    QUALIFY row_number() OVER (PARTITION BY {", ".join(source.key)} ORDER BY {order_by}) = 1)"""


WAREHOUSE_FROM_CSV = f"""
WITH parsed AS MATERIALIZED ({PARSED_RECORDS}), {", ".join(map(_deduplicated_source_cte, SOURCES))}
SELECT table_name, row_count,
    CASE WHEN table_name IN ('stg_geo', 'stg_reviews') THEN 0 WHEN table_name LIKE 'stg%'
        THEN (SELECT count(*) FROM parsed WHERE 'stg_' || layout = table_name AND is_good AND accepted) - row_count
    END AS set_aside_rows, unresolved_rows, amount, failed_checks
FROM ({ALL_TABLES})"""

INFER_MISSING_MEMBERS = f"""
WITH facts AS (
    SELECT 'sale' AS fact, order_id, customer_id, seller_id, product_id
    FROM src_items LEFT JOIN src_orders USING (order_id)
    UNION ALL SELECT 'payment', order_id, NULL, NULL, NULL FROM src_payments
    UNION ALL SELECT 'delivery', order_id, customer_id, seller_id, NULL
    FROM src_orders LEFT JOIN ({ORDER_ITEM_AGGREGATES}) USING (order_id) WHERE {sql.IS_DELIVERED}
    UNION ALL SELECT 'review', order_id, customer_id, NULL, NULL
    FROM ({CLEAN_REVIEWS_LATEST}) LEFT JOIN src_orders USING (order_id)
    UNION ALL SELECT 'order', NULL, customer_id, NULL, NULL FROM src_orders
) """ + " UNION ALL ".join(
    f"""
    SELECT 'dim_{dimension}' AS table_name, {dimension}_id AS member_id,
        (SELECT count(*) FROM src_{dimension}s) + row_number() OVER (ORDER BY {dimension}_id) AS member_key,
        count(*) FILTER (fact = 'sale') AS sale_rows, count(*) FILTER (fact = 'payment') AS payment_rows,
        count(*) FILTER (fact = 'delivery') AS delivery_rows, count(*) FILTER (fact = 'review') AS review_rows
    FROM facts ANTI JOIN src_{dimension}s USING ({dimension}_id) WHERE {dimension}_id IS NOT NULL
    GROUP BY {dimension}_id HAVING bool_or(fact <> 'review')"""
    for dimension in ("customer", "seller", "product", "order")
)
