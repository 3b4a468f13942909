"""Lookups that enrich rows with customer and seller attributes and locations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.codes import state_label
from starloom.operators.joins import lookup_join

BUYER_ID_COLUMN = "customer_unique_id"


def with_state(
    df: DataFrame, parties: DataFrame, party_type: str, output_col: str = "state"
) -> DataFrame:
    """Add the state of each row's ``customer`` or ``seller``, or ``Unknown`` if the party or its state is missing."""
    states = parties.select(
        f"{party_type}_id", col(f"{party_type}_state").alias(output_col)
    )
    return lookup_join(df, states, f"{party_type}_id").withColumn(
        output_col, state_label(output_col)
    )


def with_buyer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer columns, including the buyer ID, dropping orders with no matching customer."""
    return lookup_join(orders, customers, "customer_id", "inner")


def with_coordinates(
    parties: DataFrame, zip_centroids: DataFrame, party_type: str
) -> DataFrame:
    """Add ``<party_type>_lat`` and ``<party_type>_lng`` to customers or sellers by joining on zip code."""
    zip_col = f"{party_type}_zip_code_prefix"
    coordinates = zip_centroids.withColumnsRenamed(
        {
            "zip_code_prefix": zip_col,
            "lat": f"{party_type}_lat",
            "lng": f"{party_type}_lng",
        }
    )
    return lookup_join(parties, coordinates, zip_col)
