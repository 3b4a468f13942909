"""Identity resolution: group the customer accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from starloom.functions.reviews import truncate_id
from starloom.operators.components import connected_components
from starloom.operators.dedup import find_duplicate_keys
from starloom.operators.joins import lookup_join
from starloom.warehouse.parties import BUYER_ID_COLUMN, with_buyer


def resolve_identities(
    customers: DataFrame, orders: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Assign each account to a group of accounts transitively linked by shared buyer IDs or shared reviews.

    Graph nodes are buyers rather than accounts, so a buyer with many accounts is still a single node.
    """
    components = connected_components(
        _build_review_edges(customers, orders, raw_reviews)
    )
    accounts = lookup_join(
        customers,
        components.withColumnRenamed("node", BUYER_ID_COLUMN),
        BUYER_ID_COLUMN,
    ).select(
        "customer_id",
        BUYER_ID_COLUMN,
        coalesce("component", BUYER_ID_COLUMN).alias("person"),
    )
    groups = accounts.groupBy("person").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct(BUYER_ID_COLUMN).alias("buyer_ids"),
    )
    return lookup_join(accounts.drop(BUYER_ID_COLUMN), groups, "person").drop("person")


def _build_review_edges(
    customers: DataFrame, orders: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Link each review's buyers to its minimum buyer ID, which gives the same components as linking all pairs."""
    review_orders = (
        raw_reviews.select(
            *(truncate_id(name).alias(name) for name in ("review_id", "order_id"))
        )
        .dropna()
        .distinct()
    )
    shared_reviews = lookup_join(
        review_orders,
        find_duplicate_keys(review_orders, ["review_id"]),
        "review_id",
        "left_semi",
    )
    authors = (
        with_buyer(lookup_join(shared_reviews, orders, "order_id", "inner"), customers)
        .select("review_id", BUYER_ID_COLUMN)
        .distinct()
    )
    min_buyer_ids = authors.groupBy("review_id").agg(F.min(BUYER_ID_COLUMN).alias("b"))
    return lookup_join(authors, min_buyer_ids, "review_id").select(
        col(BUYER_ID_COLUMN).alias("a"), "b"
    )
