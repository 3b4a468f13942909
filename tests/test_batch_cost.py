"""Test that a small batch scans the stored table at most once and shuffles no more rows when it is 10x larger."""

from pathlib import Path

import pytest

from starloom import schemas
from starloom.incremental.facts import MonthlyPaymentFact
from starloom.sources.tables import TableFolder
from starloom.streaming import order_feed, source_feeds
from tests.events import event_log
from tests.marketplace import write_parquet
from tests.support import create_isolated_session

SIZES = (4_000, 40_000)
BATCH = ["o1", "o2", "o3"]


def stored(folder, table_name, schema, rows):
    write_parquet(Path(folder.path(table_name)), schema, rows)
    return folder.read(table_name)


def orders(ids):
    return [
        (
            id_,
            f"c{id_}",
            "approved",
            None,
            "2018-01-01" if id_ in BATCH else "2017-01-01",
        )
        for id_ in ids
    ]


def make_order_changes(ids, status):
    return [
        (
            len(status),
            "2018-10-01",
            "2018-10-01",
            False,
            id_,
            "c",
            status,
            None,
            "2018-01-02",
        )
        for id_ in ids
    ]


def write_to_inbox(folder, relative_path, schema, rows):
    write_parquet(Path(folder.root, "inbox", relative_path), schema, rows)
    return f"{folder.root}/inbox"


def seller_revenue(folder, ids):
    inbox = write_to_inbox(
        folder, "1", schemas.ITEMS, [(id_, 1, "p", "s") for id_ in BATCH]
    )
    return source_feeds.daily_seller_revenue(
        inbox, folder, stored(folder, "o", schemas.ORDERS, orders(ids))
    ).catch_up


def latest_reviews(folder, ids):
    inbox = write_to_inbox(
        folder, "1", schemas.RAW_REVIEWS, [(f"r{id_}", id_, "5") for id_ in BATCH]
    )
    return source_feeds.latest_reviews(
        inbox, folder, stored(folder, "o", schemas.ORDERS, orders(ids))
    ).catch_up


def payment_match(folder, ids):
    write_to_inbox(folder, "orders/1", schemas.ORDERS, orders(ids[::2]))
    inbox = write_to_inbox(
        folder, "payments/1", schemas.PAYMENTS, [(id_, 1) for id_ in ids[1::2]]
    )
    job = source_feeds.order_payment_match(inbox, folder)
    job.catch_up()
    write_to_inbox(folder, "orders/2", schemas.ORDERS, orders(["o1"]))
    write_to_inbox(folder, "payments/2", schemas.PAYMENTS, [("o2", 2), ("o3", 2)])
    return job.catch_up


def status_transitions(folder, ids):
    job = order_feed.status_transitions(
        write_to_inbox(
            folder, "1", schemas.ORDER_CHANGES, make_order_changes(ids, "new")
        ),
        folder,
    )
    job.catch_up()
    write_to_inbox(
        folder, "2", schemas.ORDER_CHANGES, make_order_changes(BATCH, "shipped")
    )
    return job.catch_up


def month_backfill(folder, ids):
    fact = MonthlyPaymentFact(folder)
    payments_df = stored(folder, "p", schemas.PAYMENTS, [(id_, 1) for id_ in ids])
    fact.load(payments_df, stored(folder, "o", schemas.ORDERS, orders(ids)))
    changes_df = stored(
        folder, "changes", schemas.ORDER_CHANGES, make_order_changes(BATCH, "shipped")
    )
    return lambda: fact.backfill(changes_df)


@pytest.mark.parametrize(
    "prepare",
    [seller_revenue, latest_reviews, payment_match, status_transitions, month_backfill],
)
def test_small_batch_has_bounded_shuffle_and_scans_table_at_most_once(
    spark, tmp_path, prepare
):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    )
    logs = []
    for size in SIZES:
        run_batch = prepare(
            TableFolder(session, f"{tmp_path}/{size}"), [f"o{i}" for i in range(size)]
        )
        with event_log(spark, tmp_path) as log:
            run_batch()
        logs.append(log)

    small_log, large_log = logs
    assert large_log.rows_shuffled <= small_log.rows_shuffled < 100
    assert large_log.rows_read - small_log.rows_read <= SIZES[1] - SIZES[0]
