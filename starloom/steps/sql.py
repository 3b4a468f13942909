"""DuckDB SQL reference implementations of the individual steps, used by the tests."""

from starloom.functions import codes, sql
from starloom.plans.sql import CHECKS_BY_KIND
from starloom.warehouse import sql as warehouse

RENAMED_PRODUCTS = f"""
SELECT * EXCLUDE (product_key, category_name_en, product_volume_cm3, size_bucket) FROM ({warehouse.DIM_PRODUCT})"""
DELIVERED_ORDERS = f"SELECT * FROM src_orders WHERE {sql.IS_DELIVERED}"
POINTS_WITH_ZIP = "SELECT * FROM raw_geo WHERE geolocation_zip_code_prefix IS NOT NULL"
CUSTOMERS_WITH_TEXT_ZIPS = """
SELECT * REPLACE (customer_zip_code_prefix::VARCHAR AS customer_zip_code_prefix) FROM src_customers"""
STRICTLY_TYPED_ORDERS = "SELECT * FROM src_orders"
NORMALIZED_ADDRESSES = f"SELECT customer_id, city, {sql.state_label('state')} AS state FROM ({warehouse.DIM_CUSTOMER})"
SELLER_REGIONS = f"SELECT seller_id, region FROM ({warehouse.DIM_SELLER})"
PRODUCT_VOLUMES = (
    f"SELECT product_id, product_volume_cm3 FROM ({warehouse.DIM_PRODUCT})"
)
PRODUCT_SIZES = f"SELECT product_id, size_bucket FROM ({warehouse.DIM_PRODUCT})"
STATUS_FLAGS = f"SELECT order_id, {sql.IS_TERMINAL} AS is_terminal, {sql.IS_DELIVERED} AS is_success FROM src_orders"
STATUS_DESCRIPTIONS = f"""
SELECT order_id, {sql.describe_code("order_status", codes.ORDER_STATUSES)} AS description_vn FROM src_orders"""
LATE_FLAGS = f"SELECT order_id, {sql.IS_LATE} AS is_late FROM src_orders"
ORDER_DATE_KEYS = f"""
SELECT order_id, purchase_date_key, approved_date_key, estimated_delivery_key FROM ({warehouse.DIM_ORDER})"""
PURCHASE_CALENDAR_PARTS = (
    f"SELECT order_id, {sql.calendar_parts('order_purchase_timestamp')} FROM src_orders"
)
HOLIDAY_PURCHASES = f"""
SELECT order_id, {sql.is_holiday("order_purchase_timestamp")} AS is_holiday_brazil FROM src_orders"""
PURCHASE_HOURS = "SELECT order_id, hour(order_purchase_timestamp)::INTEGER AS purchase_hour FROM src_orders"
DELIVERY_DURATIONS = (
    f"SELECT order_id, {sql.DELIVERY_DAYS} AS delivery_days FROM src_orders"
)
DELIVERY_DELAYS = f"SELECT order_id, {sql.DELAY_DAYS} AS delay_days FROM src_orders"
CUT_REVIEW_IDS = (
    "SELECT review_id, left(review_id, 32) AS cut_review_id FROM raw_reviews"
)
CONVERTED_REVIEW_VALUES = f"""
SELECT review_id, {sql.read_integer("review_score")} AS review_score,
    {sql.read_time("review_creation_date")} AS review_creation_date,
    {sql.read_time("review_answer_timestamp")} AS review_answer_timestamp
FROM raw_reviews"""
COMMENT_FLAGS = "SELECT review_id, review_comment_message IS NOT NULL AS has_comment FROM raw_reviews"
SCORE_LABELS = f"SELECT review_id, {sql.SCORE_LABEL} AS review_score_label FROM ({warehouse.TYPED_REVIEWS})"
ANSWER_TIMES = f"""
SELECT review_id, {sql.hours("review_creation_date", "review_answer_timestamp")} AS answer_time_hours
FROM ({warehouse.TYPED_REVIEWS})"""

ZIP_CENTROIDS = (
    f"SELECT zip_code_prefix, avg_lat, avg_lng FROM ({warehouse.ZIP_SUMMARIES})"
)
ZIP_CITIES = f"SELECT zip_code_prefix, city FROM ({warehouse.ZIP_SUMMARIES})"
ZIP_STATES = f"SELECT zip_code_prefix, state FROM ({warehouse.ZIP_SUMMARIES})"
FIRST_ORDER_DATES = warehouse.FIRST_ORDER_DATES
ORDER_ITEM_COUNTS = (
    f"SELECT order_id, item_count FROM ({warehouse.ORDER_ITEM_AGGREGATES})"
)
ORDER_FREIGHT = (
    f"SELECT order_id, freight_value FROM ({warehouse.ORDER_ITEM_AGGREGATES})"
)
ORDER_WEIGHTS = (
    f"SELECT order_id, avg_weight_g FROM ({warehouse.ORDER_ITEM_AGGREGATES})"
)
ORDER_SELLERS = f"SELECT order_id, seller_id FROM ({warehouse.ORDER_ITEM_AGGREGATES})"
OBSERVED_PAYMENT_TYPES = f"SELECT payment_type FROM ({warehouse.DIM_PAYMENTTYPE})"
ORDER_COUNTS = f"""
SELECT count(*) AS order_count, count(*) FILTER ({sql.IS_DELIVERED}) AS delivered_orders FROM src_orders"""
TOTAL_REVENUE = f"SELECT {sql.REVENUE} AS revenue FROM src_items"
REPEAT_BUYERS = "SELECT customer_unique_id, count(*) AS row_count FROM src_customers GROUP BY 1 HAVING row_count > 1"
FIRST_ACCOUNTS = """
SELECT * FROM src_customers QUALIFY customer_id = min(customer_id) OVER (PARTITION BY customer_unique_id)"""
WINNING_ANSWERS = warehouse.WINNING_ANSWERS
SALE_KEYS = f"SELECT sale_sk, order_id, order_item_id FROM ({warehouse.FACT_SALE})"

_FIRST_PURCHASE = "(SELECT min(order_purchase_timestamp)::DATE FROM src_orders)"
_LAST_PURCHASE = "(SELECT max(order_purchase_timestamp)::DATE FROM src_orders)"
_CALENDAR_DAYS = sql.day_series(
    f"least({_FIRST_PURCHASE}, '2016-01-01')",
    f"greatest({_LAST_PURCHASE}, '2018-12-31')",
)
TRADING_DAYS = sql.day_series(_FIRST_PURCHASE, _LAST_PURCHASE)
COVERING_CALENDAR = f"""
SELECT full_date, {sql.date_key("full_date")} AS date_key, {sql.calendar_parts("full_date")},
    {sql.is_holiday("full_date")} AS is_holiday_brazil
FROM ({_CALENDAR_DAYS})"""

STAGED_ORDERS = "SELECT * FROM src_orders"
ITEMS_OF_KNOWN_ORDERS = "SELECT order_id, order_item_id, order_status FROM src_items JOIN src_orders USING (order_id)"
PAYMENTS_WITH_ORDERS = """
SELECT src_payments.*, customer_id, order_approved_at FROM src_payments LEFT JOIN src_orders USING (order_id)"""
ORDERS_WITH_PAYMENTS = """
SELECT order_id, sum(payment_value)::DECIMAL(20, 2) AS paid_total
FROM src_orders LEFT JOIN src_payments USING (order_id) GROUP BY 1"""
ITEM_PRODUCT_KEYS = (
    f"SELECT order_id, order_item_id, product_key FROM ({warehouse.FACT_SALE})"
)
ITEM_SELLER_KEYS = (
    f"SELECT order_id, order_item_id, seller_key FROM ({warehouse.FACT_SALE})"
)
ITEM_LOCATION_KEYS = f"""
WITH geo AS ({warehouse.DIM_GEOLOCATION})
SELECT order_id, order_item_id,
    (SELECT geo_key FROM geo WHERE zip_code_prefix = customer_zip_code_prefix) AS geo_customer_key,
    (SELECT geo_key FROM geo WHERE zip_code_prefix = seller_zip_code_prefix) AS geo_seller_key
FROM src_items LEFT JOIN src_sellers USING (seller_id) LEFT JOIN src_orders USING (order_id)
LEFT JOIN src_customers USING (customer_id)"""
ENGLISH_CATEGORIES = (
    f"SELECT product_id, category_name_en FROM ({warehouse.DIM_PRODUCT})"
)
OVERRIDDEN_CATEGORIES = """
SELECT product_id, product_category_name AS category_name_pt, product_category_name AS category_name_en,
    NULL::VARCHAR AS lookup_table
FROM src_products"""

_CHECK_QUERY_PREFIX = f"""
SELECT * EXCLUDE (kind, check_no), if(total = 0, 0, 100 * observed::DOUBLE / total) AS pct
FROM ({CHECKS_BY_KIND}) WHERE kind"""
ROW_COUNT_CHECKS = f"{_CHECK_QUERY_PREFIX} = 'row_count'"
MANDATORY_KEY_CHECKS = f"{_CHECK_QUERY_PREFIX} = 'not_null'"
UNIQUENESS_CHECKS = f"{_CHECK_QUERY_PREFIX} = 'unique'"
NULL_RATE_CHECKS = f"{_CHECK_QUERY_PREFIX} = 'null_rate'"
INFORMATIVE_CHECKS = f"{_CHECK_QUERY_PREFIX} = 'profile'"
MONEY_CHECKS = f"{_CHECK_QUERY_PREFIX} = 'total'"
RANGE_CHECKS = f"{_CHECK_QUERY_PREFIX} = 'range'"
SOURCE_SANITY_CHECKS = f"""
SELECT check_no, check_name, table_name, found::DECIMAL(20, 2) AS observed, seen::DECIMAL(20, 2) AS total,
    if((found > 0) = is_wanted, 'PASS', 'FAIL') AS status, if(seen = 0, 0, 100 * found / seen) AS pct
FROM (
    SELECT 1, 'some order is delivered', 'src_orders', count(*) FILTER ({sql.IS_DELIVERED}), count(*), true
    FROM src_orders
    UNION ALL SELECT 2, 'no price is negative', 'src_items', count(*) FILTER (price < 0), count(*), false FROM src_items
    UNION ALL SELECT 3, 'no payment is negative', 'src_payments', count(*) FILTER (payment_value < 0), count(*), false
    FROM src_payments
) AS measured (check_no, check_name, table_name, found, seen, is_wanted)"""
