"""Recommendation candidates, which outnumber purchases several times over, are shuffled once per ranking."""

import random

from starloom import schemas
from starloom.models import recommendations
from starloom.sources.tables import TableFolder
from tests.events import event_log
from tests.support import table, create_isolated_session


def test_shuffled_rows_per_purchase_are_bounded(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rng = random.Random(0)
    buyers = [*map(str, range(500))]
    purchases = [
        (buyer, 1, str(product))
        for buyer in buyers
        for product in rng.sample(range(200), 6)
    ]
    items = table(session, schemas.ITEMS, purchases)
    customers = table(session, schemas.CUSTOMERS, zip(buyers, buyers))
    orders = table(
        session,
        schemas.ORDERS,
        [(buyer, buyer, None, "2017-01-01") for buyer in buyers],
    )
    with event_log(spark, tmp_path) as log:
        recommendations_df = recommendations.recommend(
            items, orders, customers, TableFolder(session, str(tmp_path / "out"))
        )
    assert recommendations_df.count() == 5 * len(buyers)
    assert log.rows_shuffled < 36 * len(purchases)
