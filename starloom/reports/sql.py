"""DuckDB reference queries used to test the exact (non-approximate) reports."""

from starloom.functions import codes, sql
from starloom.warehouse.sql import (
    CLEAN_REVIEWS_LATEST,
    ORDER_ITEM_AGGREGATES,
    ZIP_POSITIONS,
)

_SALES = f"""
SELECT *, year(order_approved_at)::INTEGER AS year FROM src_items JOIN src_orders USING (order_id)
WHERE {sql.in_calendar("order_approved_at")}"""
_SALES_AGGREGATES = f"count(*) AS item_count, count(DISTINCT order_id) AS order_count, {sql.REVENUE} AS revenue"
_CATEGORY = "coalesce(product_category_name_english, product_category_name, 'Unknown')"

MONTHLY_REVENUE_BY_SELLER_REGION = f"""
SELECT year, month(order_approved_at)::INTEGER AS month, {sql.region("seller_state")} AS region, {_SALES_AGGREGATES}
FROM ({_SALES}) LEFT JOIN src_sellers USING (seller_id) GROUP BY ALL"""

MONTHLY_REVENUE_FROM_STAR = MONTHLY_REVENUE_BY_SELLER_REGION

CATEGORY_REVENUE_ROLLUP = f"""
SELECT CASE WHEN category IS NULL THEN 'total' WHEN year IS NULL THEN 'category' WHEN quarter IS NULL THEN 'year'
    ELSE 'quarter' END AS level, category, year, quarter, {_SALES_AGGREGATES}
FROM (
    SELECT *, {_CATEGORY} AS category, quarter(order_approved_at)::INTEGER AS quarter
    FROM ({_SALES}) LEFT JOIN src_products USING (product_id) LEFT JOIN src_categories USING (product_category_name)
)
GROUP BY ROLLUP (category, year, quarter) HAVING count(*) > 0"""

DAILY_REVENUE_TREND = f"""
SELECT *, (sum(revenue) OVER (ORDER BY full_date ROWS 6 PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY year(full_date) ORDER BY full_date))::DECIMAL(20, 2) AS revenue_ytd,
    lag(revenue, 364) OVER (ORDER BY full_date) AS revenue_year_before
FROM (
    SELECT full_date, count(DISTINCT order_id) AS order_count, {sql.REVENUE} AS revenue
    FROM ({sql.CALENDAR}) LEFT JOIN ({_SALES}) ON full_date = order_approved_at::DATE GROUP BY 1
)"""

SALES_BY_DAY_TYPE_AND_HOUR = f"""
SELECT *, order_count / sum(order_count) OVER (PARTITION BY day_type) AS order_share
FROM (
    SELECT CASE WHEN {sql.is_holiday("order_purchase_timestamp")} THEN 'holiday'
        WHEN isodow(order_purchase_timestamp) > 5 THEN 'weekend' ELSE 'workday' END AS day_type,
        hour(order_purchase_timestamp)::INTEGER AS purchase_hour, {_SALES_AGGREGATES}
    FROM src_items JOIN src_orders USING (order_id) WHERE {sql.in_calendar("order_purchase_timestamp")} GROUP BY ALL
)"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT year, category,
    (row_number() OVER (PARTITION BY year, category ORDER BY revenue DESC, product_id))::INTEGER AS position,
    product_id, item_count, revenue
FROM (
    SELECT year, {_CATEGORY} AS category, product_id, {_SALES_AGGREGATES}
    FROM ({_SALES}) JOIN src_products USING (product_id) LEFT JOIN src_categories USING (product_category_name)
    GROUP BY ALL
)
QUALIFY position <= 10"""

SELLER_REVENUE_CONCENTRATION = f"""
WITH sellers AS (
    SELECT seller_id, {sql.REVENUE} AS revenue FROM src_items WHERE seller_id IS NOT NULL GROUP BY 1 HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS position, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS total
    FROM sellers WINDOW best AS (ORDER BY revenue DESC, seller_id)
)
SELECT seller_id, position, revenue, revenue::DOUBLE / total AS share, so_far::DOUBLE / total AS cumulative_share,
    CASE WHEN so_far - revenue < 0.80 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked"""

_PAYMENT_TOTALS_BY_TYPE = ", ".join(
    sql.total(f"if(kind = '{payment_type}', payment_value, 0)") + f" AS {payment_type}"
    for payment_type in (*codes.PAYMENT_TYPES, "other")
)

PAYMENT_MIX_BY_MONTH = f"""
SELECT coalesce({sql.month_key("order_approved_at")}, 0) AS payment_month, {_PAYMENT_TOTALS_BY_TYPE},
    count(DISTINCT order_id) AS order_count, count(DISTINCT order_id) FILTER (is_split) AS split_orders,
    avg(payment_installments) FILTER (kind = 'credit_card' AND payment_installments >= 1) AS avg_card_installments
FROM (
    SELECT *, if(payment_type IN ({sql.format_string_list(codes.PAYMENT_TYPES)}), payment_type, 'other') AS kind,
        count(*) OVER (PARTITION BY order_id) > 1 AS is_split
    FROM src_payments
) LEFT JOIN src_orders USING (order_id) GROUP BY 1"""

INSTALLMENT_SCHEDULE = f"""
WITH plans AS (
    SELECT date_trunc('month', order_approved_at) AS first_month, payment_value,
        least(greatest(payment_installments, 1), 24) AS n, ((payment_value * 100)::BIGINT // n) * 0.01 AS later
    FROM src_payments JOIN src_orders USING (order_id) WHERE payment_value IS NOT NULL AND order_approved_at IS NOT NULL
)
SELECT {sql.month_key("first_month + to_months(step::INTEGER)")} AS due_month, count(*) AS installment_count,
    {sql.total("if(step = 0, payment_value - (n - 1) * later, later)")} AS amount_due,
    {sql.total("if(step = 0, 0, later)")} AS amount_from_earlier
FROM (SELECT *, unnest(range(n)) AS step FROM plans) GROUP BY 1"""

ORDER_DRILL_ACROSS = f"""
WITH sold AS (
    SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers, sum(price + freight_value) AS billed
    FROM src_items GROUP BY 1
), settled AS (SELECT order_id, count(*) AS payments, sum(payment_value) AS paid FROM src_payments GROUP BY 1),
rated AS (SELECT order_id, count(*) AS reviews, avg(review_score) AS score FROM ({CLEAN_REVIEWS_LATEST}) GROUP BY 1)
SELECT order_id, order_status, coalesce(items, 0) AS item_count, coalesce(sellers, 0) AS seller_count,
    billed::DECIMAL(20, 2) AS item_total, coalesce(payments, 0) AS payment_count, paid::DECIMAL(20, 2) AS paid_total,
    coalesce(reviews, 0) AS review_count, score AS avg_review_score,
    if({sql.IS_DELIVERED}, {sql.DELIVERY_DAYS}, NULL) AS delivery_days,
    if({sql.IS_DELIVERED}, {sql.IS_LATE}, NULL) AS is_late
FROM src_orders LEFT JOIN sold USING (order_id) LEFT JOIN settled USING (order_id) LEFT JOIN rated USING (order_id)"""

ORDER_FUNNEL_BY_MONTH = f"""
SELECT coalesce({sql.month_key("order_purchase_timestamp")}, 0) AS purchase_month, count(*) AS order_count,
    count(order_approved_at) AS approved_orders, count(order_delivered_carrier_date) AS shipped_orders,
    count(order_delivered_customer_date) AS received_orders, count(*) FILTER ({sql.IS_TERMINAL}) AS terminal_orders,
    count(*) FILTER ({sql.IS_DELIVERED}) AS successful_orders,
    successful_orders / nullif(terminal_orders, 0) AS success_rate
FROM src_orders GROUP BY 1"""

SELLER_SCORECARD = f"""
WITH sold AS (FROM src_items JOIN src_orders USING (order_id)), rated AS (
    SELECT seller_id, count(*) AS reviews, avg(review_score) AS score
    FROM (SELECT order_id, min(seller_id) AS seller_id FROM sold GROUP BY 1 HAVING count(DISTINCT seller_id) = 1)
    JOIN ({CLEAN_REVIEWS_LATEST}) USING (order_id) WHERE review_score BETWEEN 1 AND 5 GROUP BY 1
)
SELECT seller_id, count(DISTINCT order_id) AS order_count, {sql.REVENUE} AS revenue,
    count(DISTINCT order_id) FILTER (order_delivered_carrier_date > shipping_limit_date) AS missed_handovers,
    count(DISTINCT order_id) FILTER ({sql.IS_DELIVERED}) AS delivered_orders,
    count(DISTINCT order_id) FILTER ({sql.IS_DELIVERED} AND {sql.IS_LATE}) AS late_orders,
    coalesce(max(reviews), 0) AS review_count, max(score) AS avg_review_score
FROM src_sellers LEFT JOIN sold USING (seller_id) LEFT JOIN rated USING (seller_id) GROUP BY 1"""

DELIVERY_BY_ROUTE = f"""
SELECT {sql.state_label("seller_state")} AS seller_state, {sql.state_label("customer_state")} AS customer_state,
    count(*) AS order_count, count(*) FILTER ({sql.IS_LATE}) AS late_orders, late_orders / order_count AS late_rate,
    avg(took) AS avg_days, list(took ORDER BY took NULLS LAST)[(count(took) + 1) // 2] AS median_days,
    list(took ORDER BY took NULLS LAST)[(9 * count(took) + 9) // 10] AS p90_days
FROM (SELECT *, {sql.DELIVERY_DAYS} AS took FROM src_orders WHERE {sql.IS_DELIVERED})
LEFT JOIN ({ORDER_ITEM_AGGREGATES}) USING (order_id) LEFT JOIN src_sellers USING (seller_id)
LEFT JOIN src_customers USING (customer_id) GROUP BY 1, 2"""

FREIGHT_BY_DISTANCE_AND_SIZE = f"""
WITH positions AS ({ZIP_POSITIONS}), shipped AS (
    SELECT freight_value, {sql.SIZE_BUCKET} AS size_bucket, {sql.haversine_km("origin", "destination")} AS km
    FROM src_items LEFT JOIN src_orders USING (order_id) LEFT JOIN src_customers USING (customer_id)
    LEFT JOIN src_sellers USING (seller_id) LEFT JOIN src_products USING (product_id)
    LEFT JOIN positions AS origin ON origin.zip = seller_zip_code_prefix
    LEFT JOIN positions AS destination ON destination.zip = customer_zip_code_prefix
    WHERE freight_value IS NOT NULL
)
SELECT CASE WHEN km IS NULL THEN 'Unknown' WHEN km < 100 THEN 'local' WHEN km < 500 THEN 'regional'
    WHEN km < 1500 THEN 'long' ELSE 'remote' END AS distance_band, size_bucket, count(*) AS item_count,
    {sql.total("freight_value")} AS freight_total, avg(freight_value::DOUBLE) AS avg_freight, avg(km) AS avg_km
FROM shipped GROUP BY ALL"""

OPEN_ORDER_BACKLOG = f"""
SELECT {sql.state_label("customer_state")} AS state, full_date, count(*) AS open_orders,
    count(*) FILTER (full_date >= order_estimated_delivery_date::DATE) AS overdue_orders
FROM src_orders LEFT JOIN src_customers USING (customer_id)
JOIN ({sql.CALENDAR}) ON full_date >= order_purchase_timestamp::DATE
    AND full_date < coalesce(order_delivered_customer_date::DATE, DATE '9999-12-31')
WHERE NOT {sql.IS_ABANDONED} AND NOT ({sql.IS_DELIVERED} AND order_delivered_customer_date IS NULL) GROUP BY ALL"""

REVIEW_SCORE_BY_DELAY = f"""
SELECT CASE WHEN overdue IS NULL THEN 'unknown' WHEN NOT {sql.IS_LATE} THEN 'on_time' WHEN overdue = 0 THEN 'late_0'
    WHEN overdue <= 3 THEN 'late_1_3' WHEN overdue <= 7 THEN 'late_4_7' ELSE 'late_8_plus' END AS delay_band,
    count(*) AS review_count, avg(review_score) AS avg_score,
    count(*) FILTER (review_score <= 2) / count(*) AS negative_share,
    count(review_comment_message) / count(*) AS comment_share
FROM ({CLEAN_REVIEWS_LATEST}) JOIN (SELECT *, {sql.DAYS_OVERDUE} AS overdue FROM src_orders) USING (order_id)
WHERE review_score BETWEEN 1 AND 5 AND {sql.IS_DELIVERED} GROUP BY 1"""

CUSTOMER_COHORT_RETENTION = f"""
WITH placed AS (
    SELECT customer_unique_id AS buyer, order_purchase_timestamp AS bought,
        date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id)) AS cohort
    FROM src_orders JOIN src_customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL AND NOT {sql.IS_ABANDONED}
)
SELECT {sql.month_key("cohort")} AS cohort_month, date_diff('month', cohort, bought)::INTEGER AS months_since,
    count(*) AS order_count, count(DISTINCT buyer) AS active_buyers,
    cohort_size, active_buyers / cohort_size AS retention
FROM placed JOIN (SELECT cohort, count(DISTINCT buyer) AS cohort_size FROM placed GROUP BY 1) USING (cohort)
GROUP BY 1, 2, cohort_size"""

CUSTOMER_RFM = f"""
WITH buyers AS (
    SELECT customer_unique_id, max(order_purchase_timestamp)::DATE AS last_bought,
        count(DISTINCT order_id) AS frequency, {sql.total("payment_value")} AS monetary
    FROM src_orders JOIN src_customers USING (customer_id) LEFT JOIN src_payments USING (order_id)
    WHERE {sql.IS_DELIVERED} AND order_purchase_timestamp IS NOT NULL GROUP BY 1
)
SELECT customer_unique_id, (max(last_bought) OVER () - last_bought)::INTEGER AS recency_days, frequency, monetary,
    (1 + 5 * (rank() OVER (ORDER BY last_bought) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers"""
