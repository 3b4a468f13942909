"""Brute-force DuckDB reference queries for testing the mining jobs that have exact results."""

from starloom.functions import sql
from starloom.warehouse.sql import ZIP_POSITIONS

_BASKETS = (
    "SELECT DISTINCT order_id, product_id FROM src_items WHERE product_id IS NOT NULL"
)
_COPURCHASE_EDGES = """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH baskets AS ({_BASKETS}), counts AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY 1)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    pair_orders / a.orders AS confidence,
    pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM ({_COPURCHASE_EDGES}) JOIN counts AS a ON a.product_id = product_a JOIN counts AS b ON b.product_id = product_b
WHERE product_a < product_b AND pair_orders >= 3"""

_PAGERANK_ITERATION_CTES = ", ".join(f"""ranks_{step + 1} AS (
        SELECT product_b AS product_a, 0.15 / count(*) OVER () + 0.85 * sum(score * pair_orders / weight) AS score
        FROM ranks_{step} JOIN links USING (product_a) JOIN nodes USING (product_a) GROUP BY product_b
    )""" for step in range(10))

PRODUCT_COPURCHASE_RANK = f"""
WITH baskets AS ({_BASKETS}), links AS MATERIALIZED ({_COPURCHASE_EDGES}),
nodes AS MATERIALIZED (SELECT product_a, count(*) AS neighbours, sum(pair_orders) AS weight FROM links GROUP BY 1),
ranks_0 AS (SELECT product_a, 1 / count(*) OVER () AS score FROM nodes), {_PAGERANK_ITERATION_CTES}
SELECT product_a AS product_id, neighbours, score FROM nodes JOIN ranks_10 USING (product_a)"""

FREQUENT_CATEGORY_SETS = """
WITH RECURSIVE lines AS (
    SELECT DISTINCT order_id, product_category_name AS category FROM src_items JOIN src_products USING (product_id)
    WHERE category IS NOT NULL
), baskets AS (SELECT count(DISTINCT order_id) FROM lines), contained (order_id, members) AS (
    SELECT order_id, [category] FROM lines
    UNION ALL
    SELECT order_id, list_append(members, category) FROM contained JOIN lines USING (order_id)
    WHERE category > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, category) * 500 >= greatest(3 * 500, (FROM baskets))
)
SELECT array_to_string(members, '|') AS categories, len(members)::INTEGER AS set_size, count(*) AS order_count,
    count(*) / (FROM baskets) AS support
FROM contained WHERE len(members) > 1 GROUP BY members"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE authors AS (
    SELECT DISTINCT left(review_id, 32) AS review, customer_unique_id AS buyer
    FROM raw_reviews JOIN src_orders ON left(raw_reviews.order_id, 32) = src_orders.order_id
    JOIN src_customers USING (customer_id)
), links AS (SELECT DISTINCT a.buyer AS reached, b.buyer AS further FROM authors AS a JOIN authors AS b USING (review)),
reach (customer_unique_id, reached) AS (
    SELECT DISTINCT customer_unique_id, customer_unique_id FROM src_customers
    UNION SELECT customer_unique_id, further FROM reach JOIN links USING (reached)
)
SELECT customer_id, min(customer_id) OVER same AS group_id, count(*) OVER same AS group_size,
    count(DISTINCT customer_unique_id) OVER same AS buyer_ids
FROM src_customers JOIN (SELECT customer_unique_id, min(reached) AS person FROM reach GROUP BY 1)
    USING (customer_unique_id)
WINDOW same AS (PARTITION BY person)"""

NEAREST_SELLER_BY_ZIP = f"""
WITH positions AS MATERIALIZED ({ZIP_POSITIONS}), demand AS (
    SELECT zip, lat, lng, count(*) AS customer_count FROM src_customers JOIN positions ON zip = customer_zip_code_prefix
    GROUP BY ALL
), supply AS (FROM src_sellers JOIN positions ON zip = seller_zip_code_prefix), in_reach AS (
    SELECT demand.zip, seller_id, {sql.haversine_km("demand", "supply")} AS km
    FROM demand JOIN supply ON {sql.haversine_km("demand", "supply")} <= 50
)
SELECT zip AS zip_code_prefix, customer_count, count(seller_id) AS sellers_in_reach,
    first(seller_id ORDER BY km, seller_id) AS nearest_seller_id, min(km) AS nearest_km
FROM demand LEFT JOIN in_reach USING (zip) GROUP BY ALL"""

_KMEANS_ITERATION_CTES = ", ".join(f"""served_{step} AS MATERIALIZED (
        SELECT hub_no, count(*) AS zip_count, sum(weight)::BIGINT AS order_count,
            sum(x * weight) / sum(weight) AS mean_lat, sum(y * weight) / sum(weight) AS mean_lng
        FROM (
            SELECT *, (SELECT hub_no FROM hubs_{step} ORDER BY (x - lat) ^ 2 + (y - lng) ^ 2, hub_no LIMIT 1) AS hub_no
            FROM points
        ) GROUP BY 1
    ), hubs_{step + 1} AS MATERIALIZED (
        SELECT hub_no, coalesce(mean_lat, lat) AS lat, coalesce(mean_lng, lng) AS lng
        FROM hubs_{step} LEFT JOIN served_{step} USING (hub_no)
    )""" for step in range(11))

DELIVERY_HUB_PLACEMENT = f"""
WITH points AS MATERIALIZED (
    SELECT zip, lat AS x, lng AS y, count(*) AS weight
    FROM src_orders JOIN src_customers USING (customer_id) JOIN ({ZIP_POSITIONS}) ON zip = customer_zip_code_prefix
    WHERE {sql.IS_DELIVERED} GROUP BY ALL
), hubs_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY weight DESC, zip))::INTEGER AS hub_no, x AS lat, y AS lng
    FROM points QUALIFY hub_no <= 8
), {_KMEANS_ITERATION_CTES}
SELECT hub_no, lat, lng, coalesce(zip_count, 0) AS zip_count, coalesce(order_count, 0) AS order_count
FROM hubs_10 LEFT JOIN served_10 USING (hub_no)"""
