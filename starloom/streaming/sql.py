"""DuckDB batch queries that compute the expected final result of each stream for the tests."""

from starloom.functions import sql
from starloom.incremental.sql import WINNING_CHANGES
from starloom.sources.sql import PARSED_RECORDS, loaded_rows
from starloom.warehouse.sql import WINNING_ANSWERS

STREAM_CSV_INGEST = (
    f"WITH parsed AS ({PARSED_RECORDS}) {loaded_rows('payments', 'true')}"
)

STREAM_DAILY_SELLER_REVENUE = f"""
SELECT seller_id, order_approved_at::DATE AS sale_date, count(*) AS item_count, {sql.REVENUE} AS revenue
FROM src_items JOIN src_orders USING (order_id) WHERE seller_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL"""

STREAM_REVIEWS_LATEST = f"""
SELECT raw_review_id, order_id, customer_id, review_score, review_score <= 2 AS is_negative, has_comment
FROM (
    SELECT review_id AS raw_review_id, left(order_id, 32) AS order_id,
        {sql.read_integer("review_score")} AS review_score,
        review_comment_message IS NOT NULL AS has_comment
    FROM ({WINNING_ANSWERS})
) LEFT JOIN src_orders USING (order_id) WHERE review_score IS NOT NULL"""

STREAM_ORDER_PAYMENT_MATCH = f"""
SELECT order_id, payment_sequential, payment_type, payment_value, customer_id,
    {sql.date_key("order_approved_at")} AS payment_date_key
FROM src_payments JOIN src_orders USING (order_id)"""

STREAM_ORDER_STATE = f"""
SELECT order_id, change_id, changed_at, order_status, {sql.IS_TERMINAL} AS is_terminal, {sql.IS_LATE} AS is_late
FROM ({WINNING_CHANGES}) WHERE NOT is_deleted"""

STREAM_STATUS_TRANSITIONS = f"""
WITH stays AS (
    FROM (SELECT DISTINCT * FROM order_changes WHERE NOT is_deleted AND order_status IS NOT NULL)
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
), moves AS (
    SELECT order_status AS from_status, lead(order_status) OVER in_time AS to_status,
        {sql.hours("changed_at", "lead(changed_at) OVER in_time")} AS took
    FROM stays WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT from_status, to_status, count(*) AS transition_count, avg(took) AS avg_hours, max(took) AS max_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL"""

STREAM_FEED_HEALTH = f"""
SELECT changed_at::DATE AS change_date, count(*) AS row_count, count(DISTINCT change_id) AS change_count,
    count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_changes,
    count(DISTINCT change_id) FILTER (delivers) AS delivered_changes,
    count(DISTINCT change_id) FILTER (delivers AND order_delivered_customer_date IS NULL) AS missing_times,
    CASE WHEN delivered_changes = 0 THEN 'SKIP' WHEN missing_times * 20 > delivered_changes THEN 'FAIL' ELSE 'PASS' END
        AS status
FROM (SELECT *, {sql.IS_DELIVERED} AND NOT is_deleted AS delivers FROM order_changes) GROUP BY 1"""
