"""Sentiment classification and topic clustering of review text."""

from datetime import date

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starloom.functions import dates
from starloom.functions.reviews import (
    CREATED_AT,
    MESSAGE,
    TITLE,
    has_valid_score,
    is_negative,
)
from starloom.functions.text import words
from starloom.models import training
from starloom.operators.dedup import top_per_key
from starloom.operators.joins import lookup_join
from starloom.scratch import materialize
from starloom.sources.tables import TableFolder

NUM_HASHED_TERMS = 2**15
TERMS_PER_TOPIC = 5
TOPIC_MERGE_COSINE = 0.7

# Portuguese negation words, and stop words missing from Spark's default list.
NEGATIONS = ("não", "nao", "nem", "nunca", "sem")
FILLER_WORDS = ("é",)


def classify_negative(
    reviews: DataFrame,
    output: TableFolder,
    cutoff: date = training.CUTOFF,
    num_features: int = NUM_HASHED_TERMS,
) -> DataFrame:
    """Predict which reviews on or after the cutoff are negative; write ``predictions``, ``model`` and ``metrics``.

    Naive Bayes is trained on unigrams and bigrams of the title and message. The bigrams capture negation.
    """
    bigrams = transform(
        "words", lambda word, index: concat_ws(" ", word, get("words", index + 1))
    )
    examples = (
        _filter_scored_with_message(reviews)
        .withColumn("words", words(concat_ws(" ", TITLE, MESSAGE)))
        .select(
            "review_id",
            dates.to_calendar_date(CREATED_AT).alias("day"),
            is_negative().alias("is_negative"),
            is_negative().cast("double").alias("label"),
            array_union("words", bigrams).alias("terms"),
        )
    )
    examples = materialize(examples, "examples")
    train_df = examples.filter(col("day") < cutoff)
    test_df = examples.filter(col("day") >= cutoff)
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
        NaiveBayes(smoothing=0.1),
    ]
    test_df = training.with_probability(
        stages, train_df, test_df, "negative_probability", output
    )
    predictions = output.replace(
        "predictions",
        test_df.select("review_id", "is_negative", "negative_probability"),
    )
    auc = training.area_under_roc(predictions, "is_negative", "negative_probability")
    training.report_metrics(output, {"area_under_roc": auc})
    return predictions


def assign_complaint_topics(
    reviews: DataFrame,
    topics: int = 24,
    iterations: int = 10,
    num_features: int = NUM_HASHED_TERMS,
) -> DataFrame:
    """Assign each negative review with a message a ``topic``, its ``topic_terms``, and the ``matched_terms`` it uses.

    Messages are too short to model as topic mixtures, so all their terms are hashed into L2-normalized binary vectors
    and clustered with k-means. Clusters with similar centroids are merged, giving at most ``topics`` topics.
    Topics are numbered from 1; topic 0 holds messages that contain only stop words.
    """
    complaints = materialize(
        _extract_terms(_filter_scored_with_message(reviews).filter(is_negative())),
        "complaints",
    )
    hashed = HashingTF(
        inputCol="terms", outputCol="used", numFeatures=num_features, binary=True
    ).transform(complaints)
    complaints = Normalizer(inputCol="used", outputCol="features").transform(hashed)
    has_terms, topic = size("terms") > 0, lit(0)
    distinct_vectors = materialize(
        complaints.filter(has_terms).groupBy("features").count(), "wordings"
    )
    if num_vectors := distinct_vectors.count():
        num_clusters = max(min(topics, num_vectors), 2)
        model = KMeans(
            k=num_clusters, initSteps=5, maxIter=iterations, seed=0, weightCol="count"
        ).fit(distinct_vectors)
        topic_ids = lit(_merge_similar_clusters(np.array(model.clusterCenters())))
        complaints = model.transform(complaints)
        topic = when(has_terms, topic_ids[col("prediction")]).otherwise(0)

    assignments = materialize(
        complaints.select("review_id", "terms", topic.alias("topic")), "topics"
    )
    return lookup_join(assignments, _get_top_terms(assignments), "topic").select(
        "review_id",
        "topic",
        concat_ws(", ", "leading").alias("topic_terms"),
        concat_ws(", ", array_intersect("leading", "terms")).alias("matched_terms"),
    )


def _filter_scored_with_message(reviews: DataFrame) -> DataFrame:
    return reviews.filter(has_valid_score() & (col(MESSAGE) != ""))


def _extract_terms(reviews: DataFrame) -> DataFrame:
    """Extract each message's distinct words and emoji, removing stop words and joining negations to the next word."""
    stop_words = sorted(
        {*StopWordsRemover.loadDefaultStopWords("portuguese"), *FILLER_WORDS}
        - set(NEGATIONS)
    )
    filtered_text = array_join(
        F.filter(words(MESSAGE), lambda word: ~word.isin(stop_words)), " "
    )
    terms = regexp_extract_all(
        filtered_text, lit(rf"(?:(?:{'|'.join(NEGATIONS)}) ){{0,2}}[^ ]+"), 0
    )
    return reviews.select("review_id", array_distinct(terms).alias("terms"))


def _merge_similar_clusters(centroids: np.ndarray) -> list[int]:
    """Return a 1-based topic id per cluster, merging each into the first one that meets the cosine threshold."""
    unit_vectors = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    merge_targets = (unit_vectors @ unit_vectors.T >= TOPIC_MERGE_COSINE).argmax(axis=1)
    for cluster, target in enumerate(merge_targets):
        merge_targets[cluster] = merge_targets[target]
    return (np.unique(merge_targets, return_inverse=True)[1] + 1).tolist()


def _get_top_terms(assignments: DataFrame) -> DataFrame:
    """Return each topic's most frequent terms, keeping those at least half as frequent as its top term."""
    term_counts = (
        assignments.select("topic", explode("terms").alias("term"))
        .groupBy("topic", "term")
        .count()
    )
    top_terms = top_per_key(
        term_counts,
        ["topic"],
        [desc("count"), asc("term")],
        TERMS_PER_TOPIC,
        "position",
    )
    ranked = top_terms.groupBy("topic").agg(
        sort_array(collect_list(struct("position", "term", "count"))).alias("top")
    )
    frequent_terms = F.filter(
        "top", lambda entry: 2 * entry["count"] >= col("top")[0]["count"]
    )
    return ranked.select("topic", frequent_terms["term"].alias("leading"))
