"""DuckDB reference SQL for the cleansing steps and warehouse tables, used in tests."""

from starloom.functions import codes, sql

RANKED_REVIEWS = """
SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, order_id NULLS LAST, review_score NULLS LAST,
        review_comment_title NULLS LAST, review_comment_message NULLS LAST, review_creation_date NULLS LAST
) AS place
FROM raw_reviews"""

WINNING_ANSWERS = f"SELECT * EXCLUDE (place) FROM ({RANKED_REVIEWS}) WHERE place = 1 AND review_id IS NOT NULL"

_TYPED_COLUMNS = f"""left(review_id, 32) AS review_id, left(order_id, 32) AS order_id,
    {sql.read_integer("review_score")} AS review_score, review_comment_title, review_comment_message,
    {sql.read_time("review_creation_date")} AS review_creation_date,
    {sql.read_time("review_answer_timestamp")} AS review_answer_timestamp"""

TYPED_REVIEWS = f"SELECT {_TYPED_COLUMNS} FROM raw_reviews"

CLEAN_REVIEWS_TYPED = f"SELECT * FROM ({TYPED_REVIEWS}) WHERE review_score IS NOT NULL"

CLEAN_REVIEWS_LATEST = f"""
SELECT * FROM (SELECT {_TYPED_COLUMNS} FROM ({WINNING_ANSWERS})) WHERE review_score IS NOT NULL"""

REVIEW_REJECT_REASONS = f"""
SELECT * EXCLUDE (place),
    CASE WHEN review_id IS NULL THEN 'null_id' WHEN place > 1 THEN 'superseded'
        WHEN {sql.read_integer("review_score")} IS NULL THEN 'bad_score' END AS reason
FROM ({RANKED_REVIEWS}) WHERE reason IS NOT NULL"""

ZIP_POSITIONS = """
SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM raw_geo GROUP BY 1 HAVING zip IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL"""

ZIP_SUMMARIES = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
    avg(geolocation_lat) AS avg_lat, avg(geolocation_lng) AS avg_lng,
    any_value(geolocation_city ORDER BY votes DESC, geolocation_city) AS city, max(geolocation_state) AS state
FROM (SELECT *, count(*) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_city) AS votes FROM raw_geo)
WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1"""

FIRST_ORDER_DATES = """
SELECT seller_id, min(order_purchase_timestamp)::DATE AS first_order_date
FROM src_items JOIN src_orders USING (order_id) GROUP BY 1"""

ORDER_ITEM_AGGREGATES = """
SELECT order_id, count(*) AS item_count, min(seller_id) AS seller_id,
    sum(freight_value)::DECIMAL(20, 2) AS freight_value, avg(product_weight_g) AS avg_weight_g
FROM src_items LEFT JOIN src_products USING (product_id) GROUP BY 1"""

DIM_CUSTOMER = """
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_unique_id,
    customer_zip_code_prefix AS zip_code_prefix, lower(customer_city) AS city, customer_state AS state
FROM src_customers"""

DIM_SELLER = f"""
SELECT row_number() OVER (ORDER BY seller_id) AS seller_key, seller_id, seller_zip_code_prefix AS zip_code_prefix,
    lower(seller_city) AS city, seller_state AS state, {sql.region("seller_state")} AS region, first_order_date,
    DATE '2016-01-01' AS start_date, NULL::DATE AS end_date, true AS is_current
FROM src_sellers LEFT JOIN ({FIRST_ORDER_DATES}) USING (seller_id)"""

DIM_PRODUCT = f"""
SELECT row_number() OVER (ORDER BY product_id) AS product_key, renamed.*,
    coalesce(product_category_name_english, product_category_name) AS category_name_en,
    {sql.VOLUME} AS product_volume_cm3, {sql.SIZE_BUCKET} AS size_bucket
FROM src_products AS renamed (product_id, category_name_pt, name_length, description_length, photos_qty,
    weight_g, length_cm, height_cm, width_cm)
JOIN src_products USING (product_id) LEFT JOIN src_categories USING (product_category_name)"""

DIM_GEOLOCATION = f"""
SELECT row_number() OVER (ORDER BY zip_code_prefix) AS geo_key, * REPLACE (lower(city) AS city),
    {sql.region("state")} AS region
FROM ({ZIP_SUMMARIES})"""

DIM_PAYMENTTYPE = f"""
SELECT row_number() OVER (ORDER BY payment_type) AS payment_type_key, payment_type,
    {sql.describe_code("payment_type", codes.PAYMENT_TYPES)} AS description_vn
FROM src_payments WHERE payment_type IS NOT NULL GROUP BY payment_type"""

DIM_ORDERSTATUS = f"""
SELECT row_number() OVER (ORDER BY order_status) AS status_key, order_status,
    {sql.IS_TERMINAL} AS is_terminal, {sql.IS_DELIVERED} AS is_success,
    {sql.describe_code("order_status", codes.ORDER_STATUSES)} AS description_vn
FROM src_orders WHERE order_status IS NOT NULL GROUP BY order_status"""

DIM_ORDER = f"""
SELECT row_number() OVER (ORDER BY order_id) AS order_key, order_id, customer_key, status_key AS order_status_key,
    {sql.date_key("order_purchase_timestamp")} AS purchase_date_key,
    {sql.date_key("order_approved_at")} AS approved_date_key,
    {sql.date_key("order_estimated_delivery_date")} AS estimated_delivery_key, item_count
FROM src_orders LEFT JOIN ({DIM_CUSTOMER}) USING (customer_id) LEFT JOIN ({DIM_ORDERSTATUS}) USING (order_status)
LEFT JOIN ({ORDER_ITEM_AGGREGATES}) USING (order_id)"""

FACT_SALE = f"""
SELECT row_number() OVER (ORDER BY order_id, order_item_id) AS sale_sk,
    {sql.date_key("order_approved_at")} AS sale_date_key, customer_key, seller_key, product_key, order_key,
    order_id, order_item_id, price, freight_value, hour(order_purchase_timestamp)::INTEGER AS purchase_hour
FROM src_items LEFT JOIN src_orders USING (order_id) LEFT JOIN ({DIM_ORDER}) USING (order_id)
LEFT JOIN ({DIM_SELLER}) USING (seller_id) LEFT JOIN ({DIM_PRODUCT}) USING (product_id)"""

FACT_PAYMENT = f"""
SELECT row_number() OVER (ORDER BY order_id, payment_sequential) AS payment_sk,
    approved_date_key AS payment_date_key, payment_type_key, order_key, order_id,
    payment_sequential, payment_installments, payment_value
FROM src_payments LEFT JOIN ({DIM_ORDER}) USING (order_id) LEFT JOIN ({DIM_PAYMENTTYPE}) USING (payment_type)"""

DELIVERY_MEASURES = f"""{sql.DELIVERY_DAYS} AS delivery_days,
    {sql.days("order_approved_at", "order_delivered_carrier_date")} AS processing_days,
    {sql.days("order_delivered_carrier_date", "order_delivered_customer_date")} AS transit_days,
    {sql.days("order_purchase_timestamp", "order_estimated_delivery_date")} AS estimated_delivery_days,
    {sql.IS_LATE} AS is_late, {sql.DELAY_DAYS} AS delay_days"""

FACT_DELIVERY = f"""
WITH geo AS ({DIM_GEOLOCATION})
SELECT row_number() OVER (ORDER BY order_id) AS delivery_sk,
    {sql.date_key("order_delivered_customer_date")} AS delivered_date_key, approved_date_key,
    seller_key, customer.customer_key, order_key,
    destination.geo_key AS geo_customer_key, origin.geo_key AS geo_seller_key,
    order_id, {DELIVERY_MEASURES}, freight_value, avg_weight_g
FROM src_orders JOIN ({DIM_ORDER}) USING (order_id) LEFT JOIN ({ORDER_ITEM_AGGREGATES}) USING (order_id)
LEFT JOIN ({DIM_CUSTOMER}) AS customer USING (customer_id) LEFT JOIN ({DIM_SELLER}) AS seller USING (seller_id)
LEFT JOIN geo AS destination ON destination.zip_code_prefix = customer.zip_code_prefix
LEFT JOIN geo AS origin ON origin.zip_code_prefix = seller.zip_code_prefix
WHERE {sql.IS_DELIVERED}"""

FACT_REVIEWS = f"""
SELECT row_number() OVER (
    ORDER BY review_id, order_id NULLS FIRST, review_score, review_date_key NULLS FIRST,
        creation_date_key NULLS FIRST, has_comment, answer_time_hours NULLS FIRST
) AS review_sk, *
FROM (
    SELECT {sql.date_key("review_answer_timestamp")} AS review_date_key,
        {sql.date_key("review_creation_date")} AS creation_date_key,
        customer_key, order_key, order_id, review_id, review_score,
        {sql.SCORE_LABEL} AS review_score_label,
        review_score <= 2 AS is_negative, review_comment_message IS NOT NULL AS has_comment,
        {sql.hours("review_creation_date", "review_answer_timestamp")} AS answer_time_hours
    FROM ({CLEAN_REVIEWS_LATEST}) LEFT JOIN ({DIM_ORDER}) USING (order_id)
)"""

STAR_SCHEMA_CTES = f"""dim_customer AS ({DIM_CUSTOMER}), dim_seller AS ({DIM_SELLER}), dim_product AS ({DIM_PRODUCT}),
dim_geolocation AS ({DIM_GEOLOCATION}), dim_paymenttype AS ({DIM_PAYMENTTYPE}),
dim_orderstatus AS ({DIM_ORDERSTATUS}), dim_order AS ({DIM_ORDER}), fact_sale AS ({FACT_SALE}),
fact_payment AS ({FACT_PAYMENT}), fact_delivery AS ({FACT_DELIVERY}), fact_reviews AS ({FACT_REVIEWS})"""
