"""Shared helpers for fitting, saving and evaluating models."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom import schemas
from starloom.sources.tables import TableFolder, create_local_df

log = logging.getLogger(__name__)

# Train/test split date: models are trained on data known before this day and evaluated on the rest.
CUTOFF = date(2018, 5, 1)

METRICS_SCHEMA = schemas.columns(metric=schemas.TEXT, value=schemas.DOUBLE)

Stages = Sequence[Estimator | Transformer]


def fit_and_save(
    stages: Stages, train_df: DataFrame, output: TableFolder
) -> PipelineModel:
    """Fit the pipeline, save it to ``model``, and return it reloaded, so that scoring verifies the saved copy."""
    path = f"{output.root}/model"
    Pipeline(stages=list(stages)).fit(train_df).write().overwrite().save(path)
    return PipelineModel.load(path)


def with_probability(
    stages: Stages, train_df: DataFrame, rows: DataFrame, name: str, output: TableFolder
) -> DataFrame:
    """Add the predicted probability of ``label`` 1. If ``train_df`` lacks a class, skip fitting and use a constant."""
    labels = [row.label for row in train_df.select("label").distinct().collect()]
    if len(labels) < 2:
        log.warning("the training rows do not hold both outcomes; %s is constant", name)
        return rows.withColumn(name, lit(labels[0] if labels else 0.5))
    return (
        fit_and_save(stages, train_df, output)
        .transform(rows)
        .withColumn(name, vector_to_array("probability")[1])
    )


def area_under_roc(
    predictions: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present."""
    if predictions.select(label_col).distinct().count() < 2:
        return None
    labelled = predictions.withColumn("label", col(label_col).cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        labelled
    )


def report_metrics(output: TableFolder, metrics: Mapping[str, float | None]) -> None:
    """Log a model's metrics and overwrite its ``metrics`` table."""
    log.info("metrics of %s: %s", output.root, dict(metrics))
    output.replace(
        "metrics",
        create_local_df(output.spark, METRICS_SCHEMA, metrics.items()).coalesce(1),
    )
