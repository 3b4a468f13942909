"""DuckDB SQL reference implementations of the data quality reports, used in tests."""

from starloom.functions import sql
from starloom.quality.constraints import DATE_KEYS, FOREIGN_KEYS
from starloom.schemas import SOURCES
from starloom.sources.sql import PARSED_RECORDS, loaded_rows
from starloom.warehouse.sql import CLEAN_REVIEWS_LATEST, STAR_SCHEMA_CTES

CHECK_PRIMARY_KEYS = f"WITH parsed AS ({PARSED_RECORDS}) " + " UNION ALL ".join(
    f"""
    SELECT '{layout}' AS layout, count(*) AS total_rows,
        count(*) - count({" || ".join(source.key + source.mandatory)}) AS null_rows,
        count(*) FILTER (copy_no = 2 AND {" || ".join(source.key)} IS NOT NULL) AS duplicate_keys,
        if(null_rows + duplicate_keys > 0, 'FAIL', 'PASS') AS status
    FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(source.key)}) AS copy_no FROM ({loaded_rows(layout)}))"""
    for layout, source in SOURCES.items()
)

CHECK_FOREIGN_KEYS = f"WITH src_reviews AS ({CLEAN_REVIEWS_LATEST}) " + " UNION ALL ".join(
    f"""
    SELECT '{child}_{parent}' AS reference, count(*) AS child_rows, count(*) - count(value) AS null_rows,
        count(value) FILTER (is_missing) AS orphan_rows, count(DISTINCT value) FILTER (is_missing) AS orphan_values,
        'INFO' AS status
    FROM (
        SELECT c.{column} AS value,
            NOT EXISTS (FROM {SOURCES[parent].table} AS p WHERE p.{SOURCES[parent].key[0]} = c.{column}) AS is_missing
        FROM src_{child} AS c
    )""" for child, column, parent in FOREIGN_KEYS
)

CHECK_CALENDAR_COVERAGE = f"WITH {STAR_SCHEMA_CTES} " + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name,
        count(*) AS total_rows, count(*) - count({key}) AS null_rows,
        count(*) FILTER ({key} NOT BETWEEN 20160101 AND 20181231) AS outside_rows,
        min({key}) AS min_key, max({key}) AS max_key, if(outside_rows > 0, 'FAIL', 'PASS') AS status
    FROM {table}""" for table, keys in DATE_KEYS.items() for key in keys)

_FIRST_DAY = "(SELECT strptime(least(min(min_key), 20160101)::VARCHAR, '%Y%m%d')::DATE FROM coverage)"
_LAST_DAY = "(SELECT strptime(greatest(max(max_key), 20181231)::VARCHAR, '%Y%m%d')::DATE FROM coverage)"

DIM_DATE_WIDENED = f"""
WITH coverage AS ({CHECK_CALENDAR_COVERAGE})
SELECT full_date, {sql.date_key("full_date")} AS date_key, {sql.calendar_parts("full_date")},
    {sql.is_holiday("full_date")} AS is_holiday_brazil
FROM ({sql.day_series(_FIRST_DAY, _LAST_DAY)})"""

CHECK_STRICT_CASTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count(raw) AS null_rows, count(typed) AS converted_rows,
        count(raw) - count(typed) AS failed_rows, min(raw) FILTER (typed IS NULL) AS example,
        if(failed_rows > 0, 'FAIL', 'PASS') AS status
    FROM (SELECT {name} AS raw, {parse(name)} AS typed FROM raw_reviews)"""
    for name, parse in (
        ("review_score", sql.read_integer),
        ("review_creation_date", sql.read_time),
        ("review_answer_timestamp", sql.read_time),
    )
)

PROFILE_NULL_RATES = " UNION ALL ".join(
    f"""
    SELECT '{source.table}' AS table_name, '{name}' AS column_name, count(*) AS total_rows,
        count(*) - count({name}) AS null_rows, count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_rows,
        100 * null_rows / greatest(total_rows, 1) AS null_pct,
        CASE WHEN total_rows = 0 THEN 'SKIP' WHEN null_rows * 20 > total_rows THEN 'FAIL' ELSE 'PASS' END AS status
    FROM {source.table}"""
    for source in SOURCES.values()
    for name in source.schema.names
)

DUPLICATE_REVIEW_KEYS = """
SELECT left(review_id, 32) AS review_id, count(*) AS row_count, count(DISTINCT raw_reviews) AS distinct_rows,
    count(DISTINCT left(order_id, 32)) AS distinct_orders, count(DISTINCT review_score) AS distinct_scores
FROM raw_reviews WHERE review_id IS NOT NULL GROUP BY 1 HAVING row_count > 1"""

_OUT_OF_SEQUENCE = " UNION ALL ".join(
    f"SELECT order_id, '{rule}' AS rule, {sql.hours(event_ts, prior_ts)} AS hours_early FROM src_orders WHERE {event_ts} < {prior_ts}"
    for rule, event_ts, prior_ts in (
        ("approval_before_purchase", "order_approved_at", "order_purchase_timestamp"),
        (
            "carrier_before_approval",
            "order_delivered_carrier_date",
            "order_approved_at",
        ),
        (
            "delivery_before_carrier",
            "order_delivered_customer_date",
            "order_delivered_carrier_date",
        ),
        (
            "delivery_before_purchase",
            "order_delivered_customer_date",
            "order_purchase_timestamp",
        ),
    )
)

ORDER_TIMELINE_VIOLATIONS = f"""{_OUT_OF_SEQUENCE}
UNION ALL SELECT order_id, if({sql.IS_DELIVERED}, 'delivered_without_time', 'time_without_delivered'), NULL
FROM src_orders WHERE {sql.IS_DELIVERED} = (order_delivered_customer_date IS NULL)"""

PRICE_OUTLIERS = """
WITH priced AS (FROM src_items WHERE product_id IS NOT NULL AND price > 0), usual AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price, count(*) AS priced_rows
    FROM priced GROUP BY 1 HAVING priced_rows >= 5
)
SELECT order_id, order_item_id, product_id, price, median_price, priced_rows,
    if(price > median_price, 'high', 'low') AS direction
FROM priced JOIN usual USING (product_id) WHERE price >= 5 * median_price OR 5 * price <= median_price"""

CITY_SPELLING_MAP = """
WITH mentions (state, spelling) AS (
    SELECT upper(geolocation_state), geolocation_city FROM raw_geo
    UNION ALL SELECT upper(customer_state), customer_city FROM src_customers
    UNION ALL SELECT upper(seller_state), seller_city FROM src_sellers
), spellings AS (
    SELECT state, spelling, trim(regexp_replace(lower(strip_accents(spelling)), ' +', ' ', 'g'), ' ') AS folded,
        count(*) AS row_count
    FROM mentions WHERE state IS NOT NULL AND spelling IS NOT NULL GROUP BY state, spelling
)
SELECT state, spelling, folded,
    first(spelling) OVER (PARTITION BY state, folded ORDER BY row_count DESC, spelling) AS usual_spelling, row_count
FROM spellings"""

ORDER_PAYMENT_MISMATCHES = f"""
WITH charges AS (SELECT order_id, {sql.REVENUE} AS charged FROM src_items GROUP BY 1),
receipts AS (SELECT order_id, {sql.total("payment_value")} AS received FROM src_payments GROUP BY 1)
SELECT order_id, coalesce(charged, 0) AS billed, coalesce(received, 0) AS paid,
    (paid - billed)::DECIMAL(20, 2) AS difference,
    CASE WHEN charged IS NULL THEN 'no_items' WHEN received IS NULL THEN 'no_payments'
        WHEN abs(difference) * 10000 > abs(billed) THEN if(difference > 0, 'overpaid', 'underpaid') END AS kind
FROM charges FULL JOIN receipts USING (order_id) WHERE kind IS NOT NULL"""
