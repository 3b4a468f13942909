"""Product recommendations based on what other buyers of the same products purchased next.

The model is a Markov chain: each transition between a buyer's consecutive purchases is counted in both directions.
A product's score is its highest transition probability from any product the buyer owns, plus a small popularity prior.

The top-k results are exact without scoring buyers against the whole catalogue. Each product's transitions are sorted
by score and scanned only while they could still reach the top k. To keep the many candidate rows small, they use
integer surrogate keys: ``buyer`` is arbitrary, and ``product`` is the popularity rank.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_list,
    desc,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from starloom.functions import dates
from starloom.functions.orders import PURCHASED_AT
from starloom.models import training
from starloom.operators.aggregates import union_tables
from starloom.operators.dedup import repeat_rows, top_per_key
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import Ranges, with_dense_key, with_lag
from starloom.scratch import materialize, materialize_with_ids
from starloom.sources.tables import TableFolder
from starloom.warehouse.parties import BUYER_ID_COLUMN, with_buyer

# Added to each product's transition count to shrink the scores from products with few transitions.
SHRINKAGE_LINKS = 20

# Popularity prior of the best-selling product; the product of rank n gets 1/n of this score.
BEST_SELLER_SCORE = 0.01

# To limit skew when ranking, a buyer gets one extra salt bucket per this many owned products.
OWNED_PRODUCTS_PER_SALT = 1_000


def recommend(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    output: TableFolder,
    cutoff: date = training.CUTOFF,
    count: int = 5,
) -> DataFrame:
    """Write ``recommendations`` trained on purchases before the cutoff, and ``metrics`` evaluated on the rest."""
    dated_orders = with_buyer(orders.dropna(subset=[PURCHASED_AT]), customers)
    purchases = lookup_join(
        items.dropna(subset=["product_id"]), dated_orders, "order_id", "inner"
    )
    first_purchases = purchases.groupBy(BUYER_ID_COLUMN, "product_id").agg(
        F.min(PURCHASED_AT).alias(PURCHASED_AT)
    )
    first_purchases = materialize(first_purchases, "purchases", "zstd")
    is_train = dates.to_calendar_date(PURCHASED_AT) < cutoff
    buyers = materialize_with_ids(
        first_purchases.filter(is_train)
        .groupBy(BUYER_ID_COLUMN)
        .agg(F.count("*").alias("owned")),
        "buyer",
    )
    popularity = materialize(
        first_purchases.filter(is_train).groupBy("product_id").count(), "popularity"
    )
    products = with_dense_key(
        popularity, "product", [-col("count"), "product_id"]
    ).drop("count")
    indexed = lookup_join(
        lookup_join(first_purchases, buyers, BUYER_ID_COLUMN, "inner"),
        products,
        "product_id",
    ).drop(BUYER_ID_COLUMN, "product_id")
    indexed = materialize(indexed, "purchases", "zstd")
    owned = indexed.filter(is_train)
    holdout = indexed.filter(~is_train)

    recommendations = _recommend_from_related(
        buyers, owned, _rank_related_products(owned), count
    )
    returning_buyers = holdout.select("buyer", "owned").distinct()
    best_sellers = _recommend_unowned(
        returning_buyers,
        lookup_join(owned, returning_buyers, "buyer", "left_semi"),
        count,
    )
    training.report_metrics(
        output,
        _compute_hit_rates(
            holdout, model_hit_rate=recommendations, best_seller_hit_rate=best_sellers
        ),
    )

    # Popularity ranks beyond the size of a small catalogue sort last and are dropped by the inner join.
    with_ids = lookup_join(
        lookup_join(recommendations, products, "product", "inner"), buyers, "buyer"
    )
    return output.replace(
        "recommendations",
        with_ids.select(BUYER_ID_COLUMN, "position", "product_id", "score"),
    )


def _rank_related_products(owned: DataFrame) -> DataFrame:
    """Score each ``product`` to ``companion`` transition, indexed as ``step`` by product and descending ``score``."""
    ranges = Ranges.sample(
        owned, ["buyer", PURCHASED_AT, xxhash64(PURCHASED_AT, "product")]
    )
    transitions = (
        with_lag(owned, "companion", "product", "buyer", ranges)
        .select("product", "companion")
        .dropna()
    )
    pairs = materialize(
        transitions.union(transitions.select("companion", "product"))
        .groupBy(*transitions.columns)
        .count(),
        "pairs",
    )
    totals = pairs.groupBy("product").agg(
        (F.sum("count") + SHRINKAGE_LINKS).alias("links")
    )
    score = col("count") / col("links") + BEST_SELLER_SCORE / col("companion")
    scored = materialize(
        lookup_join(pairs, totals, "product").select(
            *transitions.columns, score.alias("score")
        ),
        "scores",
    )
    return materialize(
        with_dense_key(scored, "step", ["product", -col("score"), "companion"]), "steps"
    )


def _recommend_from_related(
    buyers: DataFrame, owned: DataFrame, transitions: DataFrame, count: int
) -> DataFrame:
    """Materialize recommendations from each owned product's top ``count`` transitions, then any that may still rank.

    Only the first ``owned + count`` transitions can matter, since at least ``count`` of them lead to unowned products.
    """
    summaries = transitions.groupBy("product").agg(
        (F.min("step") - 1).alias("before"), F.count("*").alias("steps")
    )
    ranked = lookup_join(transitions, summaries, "product").withColumn(
        "rank", col("step") - col("before")
    )
    summaries = ranked.filter(col("rank") <= count + 1).groupBy(*summaries.columns)
    top_related = collect_list(
        when(col("rank") <= count, struct(col("companion").alias("product"), "score"))
    )
    next_best_score = F.max(when(col("rank") > count, col("score")))
    summaries = materialize(
        summaries.agg(top_related.alias("best"), next_best_score.alias("next_best")),
        "spans",
        "zstd",
    )
    seed_products = lookup_join(owned, summaries, "product", "inner")

    initial_top_k = _recommend_unowned(
        buyers, owned, count, seed_products.select("buyer", "owned", inline("best"))
    )
    thresholds = initial_top_k.filter(col("position") == count).select("buyer", "score")
    seeds_to_expand = lookup_join(seed_products, thresholds, "buyer", "inner").filter(
        col("next_best") >= col("score")
    )
    max_rank = least("steps", col("owned") + count)
    ranks = repeat_rows(
        seeds_to_expand.select("buyer", "owned", "before", "steps"), max_rank, "rank"
    )
    ranks = ranks.filter(col("rank") > count)
    extra_candidates = lookup_join(
        ranks.withColumn("step", col("before") + col("rank")), transitions, "step"
    )
    return _select_top_candidates(
        owned,
        count,
        initial_top_k,
        extra_candidates.withColumn("product", col("companion")),
    )


def _recommend_unowned(
    buyers: DataFrame, owned: DataFrame, count: int, *related: DataFrame
) -> DataFrame:
    """Return each buyer's top ``count`` unowned products from the best sellers and any ``related`` candidates."""
    popular = repeat_rows(
        buyers.select("buyer", "owned"), col("owned") + count, "product"
    )
    return _select_top_candidates(
        owned,
        count,
        popular.withColumn("score", BEST_SELLER_SCORE / col("product")),
        *related,
    )


def _select_top_candidates(
    owned: DataFrame, count: int, *candidates: DataFrame
) -> DataFrame:
    """Materialize each buyer's top unowned candidates in one shuffle. Only salted buyers are ranked a second time."""
    exclusions = owned.withColumn("score", lit(float("inf")))
    num_salts = floor(col("owned") / OWNED_PRODUCTS_PER_SALT) + 1
    order_by = [desc("score"), asc("product")]
    scores = (
        union_tables(
            df.select("buyer", "owned", "product", "score")
            for df in (*candidates, exclusions)
        )
        .withColumn("share", when(num_salts > 1, col("product") % num_salts))
        .repartition("buyer", "share")
        .groupBy("buyer", "share", "product")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter(col("score") < float("inf"))
    )
    top_per_salt = materialize(
        top_per_key(scores, ["buyer", "share"], order_by, count, "position"),
        "best",
        "zstd",
    )
    merged = top_per_key(
        top_per_salt.filter(isnotnull("share")), ["buyer"], order_by, count, "position"
    )
    return top_per_salt.filter(isnull("share")).unionByName(merged).drop("share")


def _compute_hit_rates(
    holdout: DataFrame, **recommendations: DataFrame
) -> dict[str, float | None]:
    """Compute, for each set of recommendations, the fraction of returning buyers who bought a recommended product."""
    combined = union_tables(
        df.select("buyer", "product", lit(name).alias("list"))
        for name, df in recommendations.items()
    )
    per_buyer = lookup_join(holdout, combined, ["buyer", "product"]).groupBy("buyer")
    hits = per_buyer.agg(
        *(
            F.max(col("list").eqNullSafe(name).cast("int")).alias(name)
            for name in recommendations
        )
    )
    rates = hits.agg(
        F.count("*").alias("testable_buyers"),
        *(avg(name).alias(name) for name in recommendations),
    )
    return rates.first().asDict()
