"""Every stream gives exactly-once results despite out-of-order input and a crash after writing a batch."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starloom import schemas
from starloom.errors import JobError
from starloom.sources.tables import read_table
from starloom.streaming import order_feed, queries, source_feeds, sql
from tests.marketplace import INPUT_TABLES, EDGE_CASE_TABLES, write_parquet
from tests.support import assert_same_table, run_sql, collect_tuples


class Feeds:
    """Stream input directories that receive the edge-case rows in two batches, with duplicates split across them."""

    def __init__(self, root: Path):
        self.root = root

    def inbox(self, name):
        (self.root / name).mkdir(parents=True)
        return str(self.root / name)

    def deliver(self, batch_index):
        for input_dir in self.root.iterdir():
            name = (
                schemas.SOURCES[input_dir.name].table
                if input_dir.name in schemas.SOURCES
                else input_dir.name
            )
            write_parquet(
                input_dir / f"{batch_index}.parquet",
                INPUT_TABLES[name],
                EDGE_CASE_TABLES[name][batch_index::2],
            )


@pytest.fixture
def feeds(tmp_path):
    return Feeds(tmp_path / "inboxes")


@pytest.fixture
def orders(spark, odd_dir):
    return read_table(spark, odd_dir, "src_orders")


def run_with_crash(job, write_input):
    def store_and_crash(batch_df, batch_id):
        job.store(batch_df, batch_id)
        raise OSError("a crash before the checkpoint, made up for the test")

    write_input(1)
    job.catch_up()
    write_input(0)
    with pytest.raises(StreamingQueryException, match="a crash before the checkpoint"):
        replace(job, store=store_and_crash).catch_up()
    job.catch_up()
    return job.result().toArrow()


@pytest.mark.parametrize(
    "stream, expected",
    [
        (order_feed.order_states, sql.STREAM_ORDER_STATE),
        (order_feed.feed_health, sql.STREAM_FEED_HEALTH),
        (order_feed.status_transitions, sql.STREAM_STATUS_TRANSITIONS),
    ],
    ids=["states", "health", "transitions"],
)
def test_order_change_streams_match_reference_sql(
    feeds, folder, odd_dir, stream, expected
):
    job = stream(feeds.inbox("order_changes"), folder)
    assert_same_table(run_with_crash(job, feeds.deliver), run_sql(odd_dir, expected))


def test_late_arriving_change_retracts_transition(feeds, folder):
    input_dir = feeds.inbox("order_changes")
    job = order_feed.status_transitions(input_dir, folder)

    def process_changes(*changes):
        rows = [
            (hour, f"2018-10-01 {hour:02}:00", "2018-11-01", False, "o", "c", status)
            for hour, status in changes
        ]
        write_parquet(
            Path(input_dir, f"{changes[0][0]}.parquet"), schemas.ORDER_CHANGES, rows
        )
        job.catch_up()
        return collect_tuples(job.result(), "from_status", "to_status", "max_hours")

    assert process_changes((1, "created"), (2, "created"), (9, "shipped")) == [
        ("created", "shipped", 8)
    ]
    assert process_changes((4, "approved")) == [
        ("approved", "shipped", 5),
        ("created", "approved", 3),
    ]


def test_daily_revenue_matches_reference_sql_and_records_excluded_items(
    feeds, folder, odd_dir, orders
):
    job = source_feeds.daily_seller_revenue(feeds.inbox("items"), folder, orders)
    assert_same_table(
        run_with_crash(job, feeds.deliver),
        run_sql(odd_dir, sql.STREAM_DAILY_SELLER_REVENUE),
    )
    assert collect_tuples(folder.read("set_aside"), "order_id", "order_item_id") == [
        ("lost", 1),
        ("lost ", 1),
        ("o2", 2),
    ]


def test_latest_reviews_match_reference_sql(feeds, folder, odd_dir, orders):
    job = source_feeds.latest_reviews(feeds.inbox("reviews"), folder, orders)
    assert_same_table(
        run_with_crash(job, feeds.deliver), run_sql(odd_dir, sql.STREAM_REVIEWS_LATEST)
    )


def test_unmatched_orders_and_payments_survive_restart(feeds, folder, odd_dir):
    feeds.inbox("orders")
    feeds.inbox("payments")
    job = source_feeds.order_payment_match(str(feeds.root), folder)
    assert_same_table(
        run_with_crash(job, feeds.deliver),
        run_sql(odd_dir, sql.STREAM_ORDER_PAYMENT_MATCH),
    )


def test_replay_rejects_target_with_existing_checkpoint(spark, odd_dir, folder):
    Path(folder.root, "checkpoint").mkdir(parents=True)
    with pytest.raises(JobError, match="already holds a stream"):
        queries.stream_feed_health(spark, odd_dir, folder.root)


def test_csv_ingest_keeps_duplicates_and_quarantines_malformed_records_once(
    feeds, folder
):
    input_dir = feeds.inbox("payments")

    def write_input(batch_index):
        # The second record is intentionally malformed.
        Path(input_dir, f"{batch_index}.csv").write_text(
            f"header\no1,1,boleto,,2.50\no{batch_index},x,boleto,1,1\n"
        )

    result = run_with_crash(
        source_feeds.csv_ingest(input_dir, folder, schemas.SOURCES["payments"]),
        write_input,
    )

    assert collect_tuples(result) == [("o1", 1, "boleto", None, 2.5)] * 2
    assert collect_tuples(folder.read("quarantine"), "record_text") == [
        ("o0,x,boleto,1,1",),
        ("o1,x,boleto,1,1",),
    ]
