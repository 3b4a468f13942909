"""Predict delivery duration and late delivery at purchase time.

Both models build on the same ridge regression of log duration. All inputs are hashed categorical features, so
each seller gets its own effect without a seller index, and a missing value is treated as another category.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    min_by,
    percentile_approx,
    sqrt,
    upper,
    weekday,
    when,
)

from starloom.functions import codes, dates
from starloom.functions.geometry import haversine_km
from starloom.functions.orders import (
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
    delivery_days,
    is_delivered,
    is_late,
)
from starloom.models import training
from starloom.operators.aggregates import named
from starloom.operators.joins import join_aggregate, lookup_join
from starloom.scratch import materialize
from starloom.sources.tables import TableFolder
from starloom.warehouse.dimensions import compute_zip_centroids
from starloom.warehouse.parties import with_coordinates

# Default number of feature hashing buckets. It should be several times the number of sellers.
NUM_HASHED_FEATURES = 2**16
ITERATIONS = 20

# Ridge penalty as an order count: a category with about this few orders is shrunk strongly towards the mean.
SHRINKAGE_ORDERS = 2

# Flooring a duration reduces it by half a day on average.
FLOORING_LOSS = 0.5


def purchase_features() -> dict[str, Column]:
    """Return the order feature expressions. To avoid leakage, they use only data available at purchase time."""
    distance_km = haversine_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    features = {
        "seller": col("seller_id"),
        "origin": upper("seller_state"),
        "destination": upper("customer_state"),
        "stays_in_state": upper("seller_state") == upper("customer_state"),
        "distance": floor(sqrt(distance_km) / 4),
        "promise": floor(8 * _log_days(ESTIMATED_DELIVERY_AT)),
        "freight": floor(3 * log1p("freight")),
        "weight": floor(log1p("weight")),
        "items": floor(log2("items")),
        "weekday": weekday(PURCHASED_AT),
    }
    return {
        name: codes.coalesce_unknown(value.cast("string"))
        for name, value in features.items()
    }


def build_delivery_examples(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geo: DataFrame,
) -> DataFrame:
    """Materialize features and timestamps for delivered orders with non-null purchase and delivery times."""
    df = join_aggregate(
        orders.filter(is_delivered()).dropna(subset=[PURCHASED_AT, DELIVERED_AT]),
        lookup_join(items, products, "product_id"),
        "order_id",
        min_by("seller_id", "order_item_id").alias("seller_id"),
        count("*").alias("items"),
        avg(col("freight_value").cast("double")).alias("freight"),
        avg("product_weight_g").alias("weight"),
    )
    centroids = compute_zip_centroids(geo)
    df = lookup_join(df, with_coordinates(sellers, centroids, "seller"), "seller_id")
    df = lookup_join(
        df, with_coordinates(customers, centroids, "customer"), "customer_id"
    )
    return materialize(
        df.select(
            "order_id",
            PURCHASED_AT,
            ESTIMATED_DELIVERY_AT,
            DELIVERED_AT,
            *named(purchase_features())
        ),
        "examples",
    )


def predict_days(
    examples: DataFrame,
    output: TableFolder,
    cutoff: date = training.CUTOFF,
    num_features: int = NUM_HASHED_FEATURES,
) -> DataFrame:
    """Predict delivery days for orders on or after ``cutoff``; write ``predictions``, ``model`` and ``metrics``."""
    valid_df = examples.filter(col(DELIVERED_AT) >= col(PURCHASED_AT)).withColumn(
        "delivery_days", delivery_days()
    )
    train_df, test_df = _split_train_test(valid_df, cutoff)
    train_count, median = (
        train_df.agg(count("*"), percentile_approx("delivery_days", 0.5))
        .fillna(0)
        .first()
    )
    estimate = lit(0.0)
    if train_count:
        test_df = training.fit_and_save(
            _duration_stages(train_count, num_features), train_df, output
        ).transform(test_df)
        estimate = greatest(expm1("expected_log_days") - FLOORING_LOSS, estimate)
    scored = output.replace(
        "predictions",
        test_df.select("order_id", "delivery_days", estimate.alias("predicted_days")),
    )
    errors = scored.agg(
        avg(F.abs(scored.delivery_days - scored.predicted_days)).alias(
            "model_mean_absolute_error"
        ),
        avg(F.abs(scored.delivery_days - median)).alias("median_mean_absolute_error"),
    )
    training.report_metrics(output, errors.first().asDict())
    return scored


def predict_lateness(
    examples: DataFrame,
    output: TableFolder,
    cutoff: date = training.CUTOFF,
    num_features: int = NUM_HASHED_FEATURES,
) -> DataFrame:
    """Predict late delivery for orders on or after ``cutoff``; write ``predictions``, ``model`` and ``metrics``.

    Late orders are rare, but every order has a duration. The duration model is therefore fitted first, and a
    logistic regression only has to compare the predicted duration with the promised one.
    """
    labeled_df = examples.dropna(subset=[ESTIMATED_DELIVERY_AT]).withColumns(
        {
            "is_late": is_late(),
            "label": is_late().cast("double"),
            "promised_log_days": _log_days(ESTIMATED_DELIVERY_AT),
        }
    )
    train_df, test_df = _split_train_test(labeled_df, cutoff)
    stages = [
        *_duration_stages(train_df.count(), num_features),
        VectorAssembler(
            inputCols=["expected_log_days", "promised_log_days"], outputCol="durations"
        ),
        LogisticRegression(
            featuresCol="durations", regParam=1e-3, tol=1e-4, maxIter=ITERATIONS
        ),
    ]
    test_df = training.with_probability(
        stages, train_df, test_df, "late_probability", output
    )
    scored = output.replace(
        "predictions", test_df.select("order_id", "is_late", "late_probability")
    )
    training.report_metrics(
        output,
        {
            "area_under_roc": training.area_under_roc(
                scored, "is_late", "late_probability"
            )
        },
    )
    return scored


def _log_days(end_col: str) -> Column:
    days = dates.elapsed_seconds(PURCHASED_AT, end_col) / dates.SECONDS_PER_DAY
    return when(days < 0, 0.0).otherwise(log1p(days))


def _split_train_test(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into labeled training orders delivered before ``cutoff`` and test orders placed on or after it."""
    placed_before = dates.to_calendar_date(PURCHASED_AT) < cutoff
    train_df = examples.filter(
        placed_before & (dates.to_calendar_date(DELIVERED_AT) < cutoff)
    )
    return train_df.withColumn("log_days", _log_days(DELIVERED_AT)), examples.filter(
        ~placed_before
    )


def _duration_stages(example_count: int, num_features: int) -> training.Stages:
    return [
        FeatureHasher(
            inputCols=list(purchase_features()),
            outputCol="features",
            numFeatures=num_features,
        ),
        LinearRegression(
            labelCol="log_days",
            predictionCol="expected_log_days",
            regParam=SHRINKAGE_ORDERS / max(example_count, 1),
            standardization=False,
            tol=1e-4,
            maxIter=ITERATIONS,
        ),
    ]
