"""Test that the stored table is not shuffled even when a batch is too large to broadcast."""

from pyspark.sql.functions import lit

from starloom.operators import joins
from starloom.sources.keyed import KeyedTable
from tests.events import event_log
from tests.support import table, collect_tuples, create_isolated_session

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_lookup_and_read_shuffle_the_batch_rather_than_the_table(spark, tmp_path):
    session = create_isolated_session(spark, NO_BROADCAST)
    row_count = 20_000
    base_df = session.range(row_count).withColumn("value", lit(0))
    batch_df = session.range(0, row_count, 200)
    keyed_table = KeyedTable(session, str(tmp_path / "keyed"), base_df.schema, ("id",))
    keyed_table.replace(base_df)
    keyed_table.upsert(batch_df.withColumn("value", lit(1)))
    with event_log(spark, tmp_path) as log:
        assert collect_tuples(keyed_table.rows_for(batch_df)) == [
            (key, 1) for key in range(0, row_count, 200)
        ]
        assert collect_tuples(keyed_table.read()) == [
            (key, int(key % 200 == 0)) for key in range(row_count)
        ]
    assert log.rows_shuffled < row_count / 10


def test_saturated_bloom_filter_does_not_change_join_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    session = create_isolated_session(spark, NO_BROADCAST)
    base_df = table(session, "key int", zip([None, 0, *range(-50, 50)]))
    batch_df = table(session, "key long", zip([None, 0, *range(-50, 50, 2)]))
    assert collect_tuples(joins.semi_join(base_df, batch_df, "key")) == sorted(
        zip([0, *range(-50, 50, 2)])
    )
    assert collect_tuples(joins.anti_join(base_df, batch_df, "key")) == list(
        zip([None, *range(-49, 50, 2)])
    )
