"""Test that a lookup join shuffles about as many bytes as a plain join."""

from starloom.operators.joins import lookup_join
from tests.events import event_log
from tests.support import create_isolated_session


def test_routing_column_adds_minimal_shuffle_overhead(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    df = session.range(50_000)
    lookup_df = session.range(1, 50_001)
    with event_log(spark, tmp_path) as plain_join_log:
        expected = df.join(lookup_df, "id").count()
    with event_log(spark, tmp_path) as lookup_join_log:
        assert lookup_join(df, lookup_df, "id", "inner").count() == expected
    assert lookup_join_log.bytes_shuffled < 1.2 * plain_join_log.bytes_shuffled
