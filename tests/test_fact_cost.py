"""Test that fact rows are joined to their orders in the same shuffle that assigns their surrogate keys."""

from pyspark.sql.functions import upper

from starloom import schemas
from starloom.operators import ordering
from starloom.warehouse import facts
from tests.events import event_log
from tests.support import table, collect_tuples, create_isolated_session


def test_payments_and_their_orders_are_shuffled_once(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    )
    ids = [*map(str, range(2_000))]
    payments_df = table(session, schemas.PAYMENTS, [(id_, 1, "boleto") for id_ in ids])
    orders_df = table(session, schemas.ORDERS, zip(ids))
    dim_order_df = table(session, schemas.DIM_ORDER, enumerate(ids))
    with event_log(spark, tmp_path) as log:
        fact_df = facts.fact_payment(
            payments_df,
            orders_df,
            dim_order_df,
            table(session, schemas.DIM_PAYMENTTYPE, [(1, "boleto")]),
        )
        assert collect_tuples(fact_df, "order_key", "order_id") == list(enumerate(ids))
    assert log.rows_shuffled < 3.5 * len(ids)


def test_parents_join_to_every_range_partition_of_hot_key_but_not_null_keys(spark):
    keys = [None] * 300 + ["a", "b"] + ["hot"] * 600 + ["unknown", "z"]
    child_df = table(spark, "key string, item int", zip(keys, range(len(keys))))
    sizes_df = table(
        spark,
        "key string, size int",
        [(None, 0), ("a", 1), ("hot", 3), ("hot", 2), ("unused", 4), ("z", 5)],
    )
    labels_df = sizes_df.select("key", upper("key").alias("label"))

    result_df = ordering.with_dense_key_and_parents(
        child_df, "number", ["key", "item"], [sizes_df, labels_df], origin=child_df
    )

    expected_by_key = {"a": (1, "A"), "hot": (2, "HOT"), "z": (5, "Z")}
    assert collect_tuples(result_df) == [
        (item + 1, key, item, *expected_by_key.get(key, (None, None)))
        for item, key in enumerate(keys)
    ]
