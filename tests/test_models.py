"""Test that models outperform naive baselines on held-out data and have no target leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from starloom import catalog, schemas
from starloom.functions import sql
from starloom.functions.orders import (
    APPROVED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
)
from starloom.models import (
    categories,
    delivery,
    forecast,
    queries,
    recommendations,
    reviews,
)
from starloom.sources.tables import TableFolder, read_tables
from starloom.warehouse.sql import CLEAN_REVIEWS_LATEST
from tests.support import run_sql, submit_queries, table, collect_tuples

MODELS = {
    name: query
    for name, query in catalog.get_all_queries().items()
    if query.__module__ == queries.__name__
}

RECENT_DELIVERIES = f"src_orders WHERE {sql.IS_DELIVERED} AND {PURCHASED_AT} >= '2018-05-01' AND {DELIVERED_AT} IS NOT NULL"
SCORED_ROWS = {
    "predict_late_delivery": f"SELECT order_id, {sql.IS_LATE} FROM {RECENT_DELIVERIES} AND {ESTIMATED_DELIVERY_AT} IS NOT NULL",
    "predict_delivery_days": f"SELECT order_id, {sql.DELIVERY_DAYS} AS took FROM {RECENT_DELIVERIES} AND took >= 0",
    "classify_negative_reviews": f"""
        SELECT review_id, review_score <= 2 FROM ({CLEAN_REVIEWS_LATEST})
        WHERE review_score BETWEEN 1 AND 5 AND review_comment_message <> '' AND review_creation_date >= '2018-05-01'""",
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    return TableFolder(spark, str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def trained(spark, large_sample_dir, outputs):
    """Return a function that fetches a model's predictions and reported metrics by name."""
    queries_with_target = {
        name: query
        for name, query in MODELS.items()
        if catalog.has_parameter(query, "target")
    }
    jobs = {
        name: partial(query, target=outputs.subfolder(name).root)
        for name, query in queries_with_target.items()
    }
    futures = submit_queries(spark, jobs, large_sample_dir)

    def get_results(name):
        return futures[name].result().to_pandas(), dict(
            collect_tuples(outputs.subfolder(name).read("metrics"))
        )

    return get_results


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    "name, truth, probability, least",
    [
        ("predict_late_delivery", "is_late", "late_probability", 0.8),
        ("classify_negative_reviews", "is_negative", "negative_probability", 0.9),
    ],
)
def test_classifiers_meet_auc_threshold_and_report_matching_metric(
    trained, outputs, name, truth, probability, least
):
    predictions, metrics = trained(name)
    assert predictions[probability].between(0, 1).all()
    assert area_under_roc(predictions[truth], predictions[probability]) >= least
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(predictions[truth], predictions[probability]), abs=0.005
    )
    assert PipelineModel.load(f"{outputs.subfolder(name).root}/model").stages


def test_delivery_days_model_beats_median_baseline(trained):
    predictions, metrics = trained("predict_delivery_days")
    mae = (predictions.predicted_days - predictions.delivery_days).abs().mean()
    assert (
        np.isfinite(predictions.predicted_days) & (predictions.predicted_days >= 0)
    ).all()
    assert mae == pytest.approx(metrics["model_mean_absolute_error"])
    assert (
        mae
        <= 0.75
        * (predictions.delivery_days - predictions.delivery_days.median()).abs().mean()
    )


@pytest.mark.parametrize("name", SCORED_ROWS)
def test_predictions_contain_exactly_the_eligible_rows_and_their_labels(
    spark, trained, large_sample_dir, odd_dir, name
):
    sample_result = pa.Table.from_pandas(trained(name)[0])
    edge_case_result = MODELS[name](spark, odd_dir).toArrow()
    assert collect_tuples(sample_result.select([0, 1])) == collect_tuples(
        run_sql(large_sample_dir, SCORED_ROWS[name])
    )
    assert collect_tuples(edge_case_result.select([0, 1])) == collect_tuples(
        run_sql(odd_dir, SCORED_ROWS[name])
    )
    assert np.isfinite(edge_case_result.column(2).to_numpy()).all()


def test_delivery_features_do_not_leak_post_purchase_data(spark, odd_dir):
    table_names = (
        "src_orders",
        "src_items",
        "src_products",
        "src_customers",
        "src_sellers",
        "raw_geo",
    )
    orders, *other_dfs = read_tables(spark, odd_dir, *table_names)
    delayed_orders = orders.withColumns(
        {
            column: col(column) + timedelta(days=40)
            for column in (APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
        }
    )
    columns = ["order_id", *delivery.purchase_features()]
    original_features, delayed_features = (
        collect_tuples(delivery.build_delivery_examples(df, *other_dfs), *columns)
        for df in (orders, delayed_orders)
    )
    assert original_features == delayed_features


def test_category_model_beats_majority_class_baseline(trained):
    products, metrics = trained("impute_product_category")
    holdout = products[products.role == "holdout"]
    assert ((products.role == "impute") == products.category.isna()).all()
    assert 0.15 <= len(holdout) / products.category.count() <= 0.25
    assert set(products.predicted_category) <= set(
        products[products.role == "train"].category
    )
    assert (holdout.category == holdout.predicted_category).mean() == pytest.approx(
        metrics["model_accuracy"]
    )
    assert (
        metrics["model_accuracy"]
        >= 4 * holdout.category.value_counts(normalize=True).max()
    )


@pytest.mark.parametrize(
    "known, proposal", [([""], ""), (["jogos", "jogos", "mapas"], "jogos"), ([], None)]
)
def test_categories_are_imputed_when_all_features_are_null(
    spark, folder, known, proposal
):
    products = table(
        spark,
        schemas.PRODUCTS,
        [(f"p{i}", category) for i, category in enumerate([*known, None])],
    )
    predictions = categories.impute_categories(products, folder, holdout_share=0)
    assert set(collect_tuples(predictions, "predicted_category")) == {(proposal,)}


def test_forecast_beats_seasonal_naive_baseline(trained, large_sample_dir):
    predictions, metrics = trained("forecast_daily_orders")
    daily_orders_sql = f"""
        SELECT {sql.state_label("customer_state")}, order_purchase_timestamp::DATE AS day, count(*)
        FROM src_orders LEFT JOIN src_customers USING (customer_id) WHERE day IS NOT NULL GROUP BY ALL"""
    actual = Counter(
        {
            (state, day): count
            for state, day, count in collect_tuples(
                run_sql(large_sample_dir, daily_orders_sql)
            )
        }
    )
    state_days = list(zip(predictions.state, predictions.full_date))
    baseline = [
        actual[state, date(2018, 8, 27) + timedelta(day.weekday())]
        for state, day in state_days
    ]

    assert (
        len(set(state_days))
        == len(state_days)
        == 28 * len({state for state, day in actual if day < forecast.FIRST_DAY})
    )
    assert predictions.actual_orders.tolist() == [actual[key] for key in state_days]
    assert (
        metrics["repeated_week_squared_error"]
        == ((predictions.actual_orders - baseline) ** 2).sum()
    )
    assert (
        (predictions.actual_orders - predictions.forecast_orders) ** 2
    ).sum() <= 0.75 * metrics["repeated_week_squared_error"]


def test_forecast_extrapolates_trend_without_leaking_future_data(spark, folder):
    mondays = [
        datetime(2018, 9, 3) - timedelta(weeks=weeks)
        for weeks in range(1, 9)
        for _ in range(10 - weeks)
    ]
    purchase_times = mondays + [datetime(2018, 9, 4)] * 99
    orders = table(
        spark,
        schemas.ORDERS,
        [(f"o{i}", "c", None, time) for i, time in enumerate(purchase_times)],
    )
    rows = collect_tuples(
        forecast.forecast_orders(orders, table(spark, schemas.CUSTOMERS, []), folder)
    )
    assert [row[3] for row in rows] == pytest.approx(
        [0 if day % 7 else 10 + day // 7 for day in range(28)]
    )


def test_state_with_only_old_orders_gets_nonzero_forecast(spark, folder):
    orders = table(
        spark,
        schemas.ORDERS,
        [("o1", "old", None, "2016-01-04"), ("o2", "new", None, "2018-08-27")],
    )
    customers = table(
        spark,
        schemas.CUSTOMERS,
        [(name, name, None, None, name) for name in ("old", "new")],
    )
    totals = dict(
        collect_tuples(
            forecast.forecast_orders(orders, customers, folder)
            .groupBy("state")
            .sum("forecast_orders")
        )
    )
    assert 0 < totals["OLD"] < totals["NEW"]


def test_recommendations_match_brute_force_scoring(spark, folder):
    rng = np.random.default_rng(9)
    histories = [
        rng.permutation(40)[:size].tolist() for size in [1, 2, 3, 5, 12, 30, 36] * 8
    ]
    histories.append([*range(2_500, 40, -1), 0])
    purchases = [
        (str(buyer), f"{item:04}", seq)
        for buyer, history in enumerate(histories)
        for seq, item in enumerate(history)
    ]
    start = datetime(2017, 1, 1)
    items = table(
        spark,
        schemas.ITEMS,
        [(f"{buyer}/{seq}", 1, product) for buyer, product, seq in purchases],
    )
    orders = [
        (f"{buyer}/{seq}", buyer, None, start + timedelta(minutes=seq))
        for buyer, _, seq in purchases
    ]
    customers = table(
        spark, schemas.CUSTOMERS, [(str(buyer),) * 2 for buyer in range(len(histories))]
    )

    recommendations_df = recommendations.recommend(
        items, table(spark, schemas.ORDERS, orders), customers, folder
    )

    buyer_counts = Counter(item for history in histories for item in history)
    transitions = np.zeros((2_501, 2_501))
    for history in histories:
        transitions[history[1:], history[:-1]] += 1
        transitions[history[:-1], history[1:]] += 1
    transitions /= transitions.sum(axis=1, keepdims=True) + 20
    ranks = {
        item: rank
        for rank, item in enumerate(
            sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item)), start=1
        )
    }
    expected = []
    for buyer, history in enumerate(histories):
        max_probs = transitions[history].max(axis=0)
        ranked_items = sorted(
            ranks.keys() - history,
            key=lambda item: (-max_probs[item] - 0.01 / ranks[item], ranks[item]),
        )
        expected += [
            (str(buyer), position, f"{item:04}")
            for position, item in enumerate(ranked_items[:5], start=1)
        ]
    assert collect_tuples(recommendations_df.drop("score")) == sorted(expected)


def test_recommendations_are_unseen_ranked_and_beat_best_seller_baseline(
    trained, large_sample_dir
):
    predictions, metrics = trained("recommend_products")
    first_purchases_sql = """
        SELECT customer_unique_id, product_id, min(order_purchase_timestamp) < '2018-05-01' AS is_past
        FROM src_items JOIN src_orders USING (order_id) JOIN src_customers USING (customer_id)
        WHERE product_id IS NOT NULL GROUP BY ALL HAVING is_past IS NOT NULL"""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommended = defaultdict(set)
    scores = defaultdict(list)
    for buyer, product, is_past in collect_tuples(
        run_sql(large_sample_dir, first_purchases_sql)
    ):
        (train_items if is_past else holdout_items)[buyer].add(product)
    for buyer, _, product, score in predictions.sort_values("position").itertuples(
        index=False
    ):
        recommended[buyer].add(product)
        scores[buyer].append(score)

    assert {
        buyer: len(products - train_items[buyer])
        for buyer, products in recommended.items()
    } == dict.fromkeys(train_items, 5)
    assert all(
        buyer_scores == sorted(buyer_scores, reverse=True)
        for buyer_scores in scores.values()
    )
    hit_rate = np.mean(
        [
            bool(holdout_items[buyer] & recommended[buyer])
            for buyer in holdout_items.keys() & train_items.keys()
        ]
    )
    assert hit_rate == pytest.approx(metrics["model_hit_rate"])
    assert hit_rate >= 2 * metrics["best_seller_hit_rate"] > 0


def test_small_catalogue_yields_fewer_recommendations(spark, folder):
    purchases = {"all": "abc", "most": "ab", "one": "a"}
    items = table(
        spark,
        schemas.ITEMS,
        [(buyer, 1, product) for buyer in purchases for product in purchases[buyer]],
    )
    orders = table(
        spark,
        schemas.ORDERS,
        [(buyer, buyer, None, "2017-01-01") for buyer in purchases],
    )
    customers = table(spark, schemas.CUSTOMERS, zip(purchases, purchases))
    recommendations_df = recommendations.recommend(
        items, orders, customers, folder
    ).drop("score")
    assert collect_tuples(recommendations_df) == [
        ("most", 1, "c"),
        ("one", 1, "b"),
        ("one", 2, "c"),
    ]


def test_distinct_complaint_themes_are_assigned_separate_topics(spark):
    # The messages are synthetic test data.
    themes = {
        "late": "entrega atrasada transportadora sumiu prazo",
        "broken": "peça quebrada caixa amassada defeito",
    }
    rng = np.random.default_rng(8)
    messages = [
        (theme, " e ".join(rng.choice(themes[theme].split(), 4)))
        for theme in list(themes) * 40
    ]
    rows = [
        (theme, "o", 1, None, message) for theme, message in [*messages, ("mute", "?!")]
    ]
    rows += [("content", "o", 5, None, themes["late"]), ("silent", "o", 1, None, "")]

    topics = collect_tuples(
        reviews.assign_complaint_topics(table(spark, schemas.REVIEWS, rows), topics=2)
    )

    assert len(topics) == 81
    assert {(theme, frozenset(terms.split(", "))) for theme, _, terms, _ in topics} == {
        *((theme, frozenset(text.split())) for theme, text in themes.items()),
        ("mute", frozenset([""])),
    }


def test_topic_terms_preserve_negations_and_emoji(spark):
    # The messages are synthetic test data.
    messages = ["Não é bom.", "não confere com o anúncio", "😠"] * 5
    reviews_df = table(
        spark,
        schemas.REVIEWS,
        [(message, "o", 1, None, message) for message in messages],
    )
    topic_terms = dict(
        collect_tuples(
            reviews.assign_complaint_topics(reviews_df), "review_id", "topic_terms"
        )
    )
    assert [topic_terms[message] for message in messages[:3]] == [
        "não bom",
        "anúncio, não confere",
        "😠",
    ]


def test_every_review_gets_a_topic_with_large_vocabulary(spark):
    reviews_df = table(
        spark,
        schemas.REVIEWS,
        [("r", "o", 1, None, f"palavra{i // 2}") for i in range(24_000)],
    )
    assert (
        reviews.assign_complaint_topics(reviews_df, topics=4)
        .filter("topic > 0")
        .count()
        == 24_000
    )
