"""Repairing a few null keys does not shuffle the whole warehouse."""

from starloom import schemas
from starloom.sources.tables import TableFolder
from starloom.warehouse.inferred import infer_members
from tests.events import event_log
from tests.support import table, collect_tuples


def test_inferring_one_seller_keeps_shuffle_close_to_distinct_id_count(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path / "tables"))
    keys = range(1, 2_001)
    rows_by_table = {
        "stg_orders": [(f"o{key}", "c") for key in keys],
        "stg_items": [(f"o{key}", 1, "p", "s" if key > 1 else "new") for key in keys],
        "dim_customer": [(1, "c")],
        "dim_seller": [(1, "s")],
        "dim_product": [(1, "p")],
        "dim_order": [(key, f"o{key}", 1) for key in keys],
        "fact_sale": [
            (key, None, 1, 1 if key > 1 else None, 1, key, f"o{key}", 1) for key in keys
        ],
        **dict.fromkeys(
            ["stg_payments", "fact_payment", "fact_delivery", "fact_reviews"], ()
        ),
    }
    folder.replace_all(
        {
            name: table(spark, schemas.TABLE_SCHEMAS[name], rows_by_table[name])
            for name in rows_by_table
        }
    )
    with event_log(spark, tmp_path) as log:
        assert collect_tuples(infer_members(folder, folder)) == [
            ("dim_seller", "new", 2, 1, 0, 0, 0)
        ]
    assert log.rows_shuffled < 2 * len(keys)
