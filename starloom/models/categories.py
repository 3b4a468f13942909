"""Imputation of missing product categories."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, isnull, lit, log1p, when

from starloom import schemas
from starloom.functions import deterministic_uniform
from starloom.models import training
from starloom.sources.tables import TableFolder

NUMERIC_FEATURES = [
    field.name for field in schemas.PRODUCTS if field.dataType != schemas.TEXT
]


def impute_categories(
    products: DataFrame, output: TableFolder, holdout_share: float = 0.2
) -> DataFrame:
    """Predict categories and write ``category_proposals`` and ``metrics``. Known categories are never overwritten.

    The numeric features are roughly log-normal within a category, so Gaussian naive Bayes is fitted on their
    logarithms. The holdout split uses a hash of the product ID, so it is reproducible across runs.
    """
    role = when(isnull("category"), "impute").when(
        deterministic_uniform("product_id") < holdout_share, "holdout"
    )
    df = products.withColumnRenamed("product_category_name", "category").withColumns(
        {"role": role.otherwise("train")}
        | {name: log1p(name) for name in NUMERIC_FEATURES}
    )
    is_training = col("role") == "train"
    train_count, *means = (
        df.filter(is_training)
        .agg(count("*"), *map(avg, NUMERIC_FEATURES))
        .fillna(0)
        .first()
    )
    predictions = df.withColumn("predicted_category", lit(None).cast("string"))
    most_frequent = None
    if train_count:
        df = df.fillna(dict(zip(NUMERIC_FEATURES, means))).withColumn(
            "features", array_to_vector(array(*NUMERIC_FEATURES))
        )
        indexer = StringIndexer(inputCol="category", outputCol="label").fit(
            df.filter(is_training)
        )
        model = NaiveBayes(modelType="gaussian").fit(
            indexer.transform(df.filter(is_training))
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        )
        predictions = label_decoder.transform(model.transform(df))
        most_frequent = indexer.labels[0]

    proposals = predictions.select(
        "product_id", "category", "role", "predicted_category"
    )
    proposals = output.replace("category_proposals", proposals)
    accuracies = proposals.filter(col("role") == "holdout").agg(
        avg((col("category") == col("predicted_category")).cast("int")).alias(
            "model_accuracy"
        ),
        avg((col("category") == lit(most_frequent)).cast("int")).alias(
            "most_frequent_accuracy"
        ),
    )
    training.report_metrics(output, accuracies.first().asDict())
    return proposals
