"""DuckDB reference queries for tests, computing each incremental job's expected result as a full rebuild."""

from starloom.functions import sql
from starloom.warehouse.sql import (
    DELIVERY_MEASURES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    ORDER_ITEM_AGGREGATES,
)

WINNING_CHANGES = """
SELECT * FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1"""

ORDERS_UPSERT = f"""
SELECT * FROM src_orders WHERE order_id NOT IN (SELECT order_id FROM order_changes)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, received_at, is_deleted) FROM ({WINNING_CHANGES}) WHERE NOT is_deleted"""

DIM_ORDER_STABLE_KEYS = f"""
WITH arrivals AS (
    SELECT order_id, NULL::INTEGER AS added_month, order_status AS first_status FROM src_orders
    UNION ALL SELECT order_id, {sql.month_key("min(received_at)")}, NULL FROM order_changes
    WHERE order_id NOT IN (SELECT order_id FROM src_orders) GROUP BY 1
)
SELECT row_number() OVER (ORDER BY added_month NULLS FIRST, order_id) AS order_key, order_id, added_month,
    if(change_id IS NULL, first_status, order_status) AS order_status, coalesce(is_deleted, false) AS is_deleted
FROM arrivals LEFT JOIN ({WINNING_CHANGES}) USING (order_id)"""

FACT_DELIVERY_INCREMENTAL = f"""
SELECT order_id, delivered_date_key, delivery_days, processing_days, transit_days, delay_days, is_late, freight_value
FROM (
    SELECT order_id, {sql.date_key("order_delivered_customer_date")} AS delivered_date_key, {DELIVERY_MEASURES},
        freight_value
    FROM ({ORDERS_UPSERT}) LEFT JOIN ({ORDER_ITEM_AGGREGATES}) USING (order_id) WHERE {sql.IS_DELIVERED}
)"""

FACT_SALE_INCREMENTAL = f"""
WITH items AS (
    SELECT *, min(coalesce({sql.month_key("received_at")}, 0)) OVER (PARTITION BY order_id, order_item_id) AS first_seen
    FROM (FROM src_items UNION ALL BY NAME FROM item_changes)
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT sale_sk, {sql.date_key("order_approved_at")} AS sale_date_key, customer_key, seller_key, product_key, order_key,
    order_id, order_item_id, price, freight_value, hour(order_purchase_timestamp)::INTEGER AS purchase_hour
FROM (SELECT *, row_number() OVER (ORDER BY first_seen, order_id, order_item_id) AS sale_sk FROM items) AS sales
LEFT JOIN ({ORDERS_UPSERT}) USING (order_id) LEFT JOIN ({DIM_ORDER_STABLE_KEYS}) USING (order_id)
LEFT JOIN ({DIM_CUSTOMER}) USING (customer_id) LEFT JOIN ({DIM_SELLER}) USING (seller_id)
LEFT JOIN ({DIM_PRODUCT}) USING (product_id)
WHERE sales.is_deleted IS NOT true"""

FACT_PAYMENT_MONTH_BACKFILL = f"""
WITH dated AS (
    SELECT payment_value, was.order_approved_at::DATE AS old_day, now.order_approved_at::DATE AS new_day
    FROM src_payments LEFT JOIN src_orders AS was USING (order_id) LEFT JOIN ({ORDERS_UPSERT}) AS now USING (order_id)
), sides AS (SELECT *, old_day AS approved, false AS is_after FROM dated UNION ALL SELECT *, new_day, true FROM dated)
SELECT coalesce({sql.month_key("approved")}, 0) AS payment_month, count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after, {sql.total("if(is_after, payment_value, 0)")} AS total_after,
    bool_or(old_day IS DISTINCT FROM new_day) AS rewritten
FROM sides GROUP BY 1"""

DIM_SELLER_HISTORY = f"""
WITH daily AS (
    SELECT seller_id, seller_zip_code_prefix AS zip_code_prefix, lower(seller_city) AS city, seller_state AS state,
        greatest(changed_at::DATE, DATE '2016-01-01') AS start_date
    FROM (FROM src_sellers UNION ALL BY NAME FROM seller_changes)
    QUALIFY row_number() OVER (
        PARTITION BY seller_id, start_date ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
), moves AS (
    FROM daily QUALIFY [zip_code_prefix, city, state]
        IS DISTINCT FROM lag([zip_code_prefix, city, state]) OVER (PARTITION BY seller_id ORDER BY start_date)
)
SELECT seller_id, (row_number() OVER in_time)::INTEGER AS version_no, zip_code_prefix, city, state,
    {sql.region("state")} AS region, start_date, lead(start_date) OVER in_time AS end_date,
    end_date IS NULL AS is_current
FROM moves WINDOW in_time AS (PARTITION BY seller_id ORDER BY start_date)"""

FACT_SALE_SELLER_AS_OF = f"""
SELECT order_id, order_item_id, src_items.seller_id, price, order_approved_at::DATE AS sale_date,
    start_date AS version_start, zip_code_prefix, state, is_current
FROM src_items LEFT JOIN src_orders USING (order_id)
LEFT JOIN ({DIM_SELLER_HISTORY}) AS history ON history.seller_id = src_items.seller_id
    AND start_date <= order_approved_at::DATE AND order_approved_at::DATE < coalesce(end_date, DATE 'infinity')"""
