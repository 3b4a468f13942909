"""Compare the exact reports with hand-computed rows, using minimal inputs that cover each report's edge cases.

Nothing here is derived from the library's constants or SQL. All records, including malformed ones, are synthetic.
"""

from datetime import date, timedelta
from decimal import Decimal as D
from math import pi

import pytest

from starloom import catalog
from tests.marketplace import make_csv_records, write_tables
from tests.support import get_selected_param_values, submit_queries, collect_tuples


def order(
    order_id,
    status=None,
    customer="c",
    bought=None,
    approved=None,
    shipped=None,
    received=None,
    promised=None,
):
    return order_id, customer, status, bought, approved, shipped, received, promised


def items(*rows):
    """Build order item rows from (order, product, seller, price, freight) and an optional shipping deadline."""
    return [
        (row[0], item_id, *row[1:3], (*row, None)[5], *row[3:5])
        for item_id, row in enumerate(rows, start=1)
    ]


def payments(*rows):
    """Build payment rows from (order, type, installments, value)."""
    return [
        (row[0], sequence_no, *row[1:]) for sequence_no, row in enumerate(rows, start=1)
    ]


SALES = {
    "src_orders": [
        order("first", approved="2016-01-01", bought="2016-05-01 09:59"),
        order("may", approved="2016-05-31 23:59:59", bought="2016-05-07 09:00"),
        order(
            "last",
            "canceled",
            approved="2018-12-31 23:59:59",
            bought="2016-05-08 23:00",
        ),
        order("late", approved="2019-01-01", bought="2016-05-09 00:00"),
        order("never", bought="2015-12-31 23:59"),
    ],
    "src_items": items(
        ("first", "book", "south", "10.00", "1.00"),
        ("first", "paper", "south", "20.00", None),
        ("first", "gone", "padded", "3.00", "0.00"),
        ("may", "paper", None, "11.00", "0.00"),
        ("last", "toy", "south", None, "5.00"),
        *(
            (order_id, "book", "south", "100.00", "0.00")
            for order_id in ("late", "never", "unknown")
        ),
    ),
    "src_sellers": [("south", None, None, "rs"), ("padded", None, None, "RS ")],
    "src_products": [("book", "livros"), ("paper", "revistas"), ("toy", "jogos")],
    "src_categories": [("livros", "print"), ("revistas", "print"), ("jogos", None)],
}
MONTHLY_REVENUE = [
    (2016, 1, "South", 2, 1, 11),
    (2016, 1, "Unknown", 1, 1, 3),
    (2016, 5, "Unknown", 1, 1, 11),
    (2018, 12, "South", 1, 1, 0),
]
KM_PER_DEGREE = 6371 * pi / 180

# Report name -> (input tables, all expected rows).
CASES = {
    "monthly_revenue_by_seller_region": (SALES, MONTHLY_REVENUE),
    "monthly_revenue_from_star": (SALES, MONTHLY_REVENUE),
    "category_revenue_rollup": (
        SALES,
        [
            ("category", "Unknown", None, None, 1, 1, 3),
            ("category", "jogos", None, None, 1, 1, 0),
            ("category", "print", None, None, 3, 2, 22),
            ("quarter", "Unknown", 2016, 1, 1, 1, 3),
            ("quarter", "jogos", 2018, 4, 1, 1, 0),
            ("quarter", "print", 2016, 1, 2, 1, 11),
            ("quarter", "print", 2016, 2, 1, 1, 11),
            ("total", None, None, None, 5, 3, 25),
            ("year", "Unknown", 2016, None, 1, 1, 3),
            ("year", "jogos", 2018, None, 1, 1, 0),
            ("year", "print", 2016, None, 3, 2, 22),
        ],
    ),
    "sales_by_day_type_and_hour": (
        SALES,
        [
            ("holiday", 9, 3, 1, 14, 1.0),
            ("weekend", 9, 1, 1, 11, 0.5),
            ("weekend", 23, 1, 1, 0, 0.5),
            ("workday", 0, 1, 1, 100, 1.0),
        ],
    ),
    "top_products_per_category": (
        {
            "src_orders": [order("o", approved="2017-01-01")],
            "src_items": items(
                *(("o", product, "s", "1.00", "0.00") for product in "zzabcdefghiZ???")
            ),
            "src_products": [(product,) for product in "zabcdefghiZ"],
        },
        [
            (2017, "Unknown", 1, "z", 2, 2),
            *((2017, "Unknown", *ranked, 1, 1) for ranked in enumerate("Zabcdefgh", 2)),
        ],
    ),
    "seller_revenue_concentration": (
        {
            "src_items": items(
                *(
                    ("o", "p", *sale, "0")
                    for sale in [("b", "40"), ("a", "40"), ("c", "15"), ("d", "5")]
                ),
                *(
                    ("o", "p", *sale, "0")
                    for sale in [("zero", "0"), ("refund", "-9"), (None, "9")]
                ),
            )
        },
        [
            ("a", 1, 40, 0.4, 0.4, "A"),
            ("b", 2, 40, 0.4, 0.8, "A"),
            ("c", 3, 15, 0.15, 0.95, "B"),
            ("d", 4, 5, 0.05, 1.0, "C"),
        ],
    ),
    "payment_mix_by_month": (
        {
            "src_orders": [
                order("a", approved="2017-03-01"),
                order("b", approved="2017-03-31"),
            ],
            "src_payments": payments(
                ("a", "credit_card", 4, "10.00"),
                ("a", "credit_card", 0, "1.00"),
                ("a", "Voucher", 9, "2.00"),
                ("a", None, 9, "3.00"),
                ("b", "credit_card", 1, None),
                ("unknown", "boleto", 1, "-7.00"),
            ),
        },
        [(0, 0, -7, 0, 0, 0, 0, 1, 0, None), (201703, 11, 0, 0, 0, 0, 5, 2, 1, 2.5)],
    ),
    "installment_schedule": (
        {
            "src_orders": [
                order("a", approved="2018-11-30"),
                order("long", approved="2020-01-31"),
                order("open"),
            ],
            "src_payments": payments(
                ("a", None, 3, "100.00"),
                ("a", None, 2, "-0.03"),
                ("a", None, -4, "5.00"),
                ("a", None, 6, None),
                ("long", None, 99, "24.00"),
                ("open", None, 1, "1.00"),
            ),
        },
        [
            (201811, 3, D("38.32"), 0),
            (201812, 2, D("33.32"), D("33.32")),
            (201901, 1, D("33.33"), D("33.33")),
            (202001, 1, 1, 0),
            *(
                (month, 1, 1, 1)
                for month in [*range(202002, 202013), *range(202101, 202113)]
            ),
        ],
    ),
    "order_drill_across": (
        {
            "src_orders": [
                order(
                    "full",
                    "delivered",
                    bought="2017-01-02",
                    received="2017-01-01 23:00",
                ),
                order(
                    "bare",
                    "Delivered",
                    bought="2017-01-01",
                    received="2017-02-01",
                    promised="2017-01-05",
                ),
            ],
            "src_items": items(
                *(("full", "p", seller, "2.00", "1.00") for seller in ("s", "s", None))
            ),
            "src_payments": payments(
                ("full", None, 1, "9.00"),
                ("full", None, 1, None),
                ("unknown", None, 1, "1.00"),
            ),
            "raw_reviews": [
                ("r1", "full", "1"),
                ("r1", "full", "1"),
                ("r2", "full", "6"),
            ],
        },
        [
            ("bare", "Delivered", 0, 0, None, 0, None, 0, None, None, None),
            ("full", "delivered", 3, 1, 9, 2, 9, 2, 3.5, -1, False),
        ],
    ),
    "order_funnel_by_month": (
        {
            "src_orders": [
                order("a", "delivered", bought="2017-01-01", received="2017-03-01"),
                order(
                    "b",
                    "canceled",
                    bought="2017-01-31",
                    approved="2017-02-01",
                    shipped="2017-02-02",
                ),
                order("c", "Delivered", bought="2017-01-15", approved="2017-01-15"),
                order("d"),
            ]
        },
        [(0, 1, 0, 0, 0, 0, 0, None), (201701, 3, 2, 1, 1, 2, 1, 0.5)],
    ),
    "seller_scorecard": (
        {
            "src_sellers": [("a",), ("b",), ("idle",)],
            "src_orders": [
                order(
                    "own",
                    "delivered",
                    shipped="2017-01-05",
                    received="2017-01-09",
                    promised="2017-01-09",
                ),
                order(
                    "both",
                    "delivered",
                    shipped="2017-01-05",
                    received="2017-01-09 00:01",
                    promised="2017-01-09",
                ),
            ],
            "src_items": items(
                ("own", "p", "a", "1.00", "1.00", "2017-01-04"),
                ("own", "p", "a", "1.00", None, "2017-01-06"),
                ("own", "p", None, "1.00", "1.00"),
                ("both", "p", "a", "3.00", "0.00", "2017-01-05"),
                ("both", "p", "b", "4.00", "0.00"),
                ("unknown", "p", "b", "9.00", "0.00"),
            ),
            "raw_reviews": [
                ("r1", "own", "4"),
                ("r2", "own", "0"),
                ("r3", "both", "1"),
            ],
        },
        [
            ("a", 2, 5, 1, 2, 1, 1, 4.0),
            ("b", 1, 4, 0, 1, 1, 0, None),
            ("idle", 0, 0, 0, 0, 0, 0, None),
        ],
    ),
    "delivery_by_route": (
        {
            "src_orders": [
                order("lost", "delivered", customer="nobody"),
                *(
                    order(
                        f"o{day}",
                        "delivered",
                        "c",
                        "2017-01-10 12:00",
                        None,
                        None,
                        f"2017-01-{day}",
                        "2017-01-17",
                    )
                    for day in range(10, 20)
                ),
            ],
            "src_items": items(
                *(
                    (f"o{day}", "p", seller, None, None)
                    for day in range(10, 20)
                    for seller in "aZ"
                )
            ),
            "src_sellers": [("Z", None, None, "sp"), ("a", None, None, "AM")],
            "src_customers": [("c", "buyer", None, None, "rj ")],
        },
        [
            ("SP", "RJ ", 10, 2, 0.2, 3.5, 3, 7),
            ("Unknown", "Unknown", 1, 0, 0.0, None, None, None),
        ],
    ),
    "freight_by_distance_and_size": (
        {
            "src_orders": [order("o")],
            "src_customers": [("c", "buyer", "0")],
            "src_sellers": [("near", "1"), ("far", "2"), ("nowhere", "3")],
            "raw_geo": [
                ("0", 0.0, 0.0),
                ("1", 0.0, 0.0),
                ("1", None, 1.0),
                ("2", 0.0, 14.0),
                ("3", 1.0, None),
            ],
            "src_products": [
                (name, *[None] * 5, length, 10.0, 10.0)
                for name, length in (("under", 9.9), ("at", 10.0))
            ],
            "src_items": items(
                ("o", "under", "near", None, "1.00"),
                ("o", "under", "near", None, "0.01"),
                ("o", "under", "near", "1.00", None),
                ("o", "at", "far", None, "8.00"),
                ("o", "gone", "nowhere", None, "2.00"),
            ),
        },
        [
            ("Unknown", "Unknown", 1, 2, 2.0, None),
            ("local", "Small", 2, D("1.01"), 0.505, KM_PER_DEGREE / 2),
            ("remote", "Medium", 1, 8, 8.0, KM_PER_DEGREE * 14),
        ],
    ),
    "open_order_backlog": (
        {
            "src_orders": [
                order(
                    "old",
                    "delivered",
                    bought="2015-06-01",
                    received="2016-01-03 23:00",
                    promised="2016-01-02",
                ),
                order("stuck", customer="nobody", bought="2018-12-30 23:59"),
                order(
                    "instant",
                    "delivered",
                    bought="2017-01-01 08:00",
                    received="2017-01-01 20:00",
                ),
                order("timeless", "delivered", bought="2017-01-01"),
                order("dropped", "canceled", bought="2017-01-01"),
            ],
            "src_customers": [("c", "buyer", None, None, "sp")],
        },
        [
            ("SP", date(2016, 1, 1), 1, 0),
            ("SP", date(2016, 1, 2), 1, 1),
            ("Unknown", date(2018, 12, 30), 1, 0),
            ("Unknown", date(2018, 12, 31), 1, 0),
        ],
    ),
    "review_score_by_delay": (
        {
            "src_orders": [
                order(
                    str(i),
                    "delivered",
                    received=time and f"2017-01-{time}",
                    promised="2017-01-10",
                )
                for i, time in enumerate(
                    ["10", "10 23:59", "13 23:59", "14", "18", None]
                )
            ],
            "raw_reviews": [
                *((f"r{i}", str(i), score) for i, score in enumerate("543213")),
                ("again", "0", "2", None, ""),
                ("beyond", "0", "6"),
            ],
        },
        [
            ("late_0", 1, 4.0, 0.0, 0.0),
            ("late_1_3", 1, 3.0, 0.0, 0.0),
            ("late_4_7", 1, 2.0, 1.0, 0.0),
            ("late_8_plus", 1, 1.0, 1.0, 0.0),
            ("on_time", 2, 3.5, 0.5, 0.5),
            ("unknown", 1, 3.0, 0.0, 0.0),
        ],
    ),
    "customer_cohort_retention": (
        {
            "src_customers": [("a1", "ana"), ("a2", "ana"), ("b", "bia")],
            "src_orders": [
                order("1", customer="a1", bought="2016-12-31 23:59"),
                order("2", customer="a1", bought="2017-01-01"),
                order("3", customer="a2", bought="2017-01-31"),
                order("4", "canceled", customer="b", bought="2016-01-01"),
                order("5", customer="b", bought="2016-12-01"),
                order("6", customer="nobody", bought="2016-12-01"),
            ],
        },
        [(201612, 0, 2, 2, 2, 1.0), (201612, 1, 2, 1, 2, 0.5)],
    ),
    "customer_rfm": (
        {
            "src_customers": [(name, name) for name in "abc"],
            "src_orders": [
                order("1", "delivered", "a", "2017-01-01"),
                order("2", "delivered", "a", "2017-01-09 23:59"),
                order("3", "delivered", "b", "2017-01-10 00:01"),
                order("4", "delivered", "c", "2017-01-09"),
                order("5", "shipped", "c", "2018-01-01"),
            ],
            "src_payments": payments(
                ("1", None, 1, "2.00"), ("2", None, 1, "3.00"), ("3", None, 1, "-1.00")
            ),
        },
        [("a", 1, 2, 5, 1, 4, 4), ("b", 0, 1, -1, 4, 1, 1), ("c", 1, 1, 0, 1, 1, 2)],
    ),
    "order_payment_mismatches": (
        {
            "src_items": items(
                *(
                    (name, "p", "s", "9990.00", "10.00")
                    for name in ("at", "over", "under", "unpaid")
                )
            ),
            "src_payments": payments(
                ("at", None, 1, "10001.00"),
                ("over", None, 1, "10001.01"),
                ("under", None, 1, "10000.00"),
                ("under", None, 1, "-1.01"),
                ("empty", None, 1, None),
            ),
        },
        [
            ("empty", 0, 0, 0, "no_items"),
            ("over", 10_000, D("10001.01"), D("1.01"), "overpaid"),
            ("under", 10_000, D("9998.99"), D("-1.01"), "underpaid"),
            ("unpaid", 10_000, 0, -10_000, "no_payments"),
        ],
    ),
    "price_outliers": (
        {
            "src_items": items(
                *(
                    ("o", "p", "s", price, None)
                    for price in ("2", "2.01", "10", "12", "49.99", "50", "0")
                ),
                *(
                    ("o", "rare", "s", price, None)
                    for price in ("1.00", "1.00", "1.00", "99.00", None)
                ),
            )
        },
        [("o", 1, "p", 2, 10, 6, "low"), ("o", 6, "p", 50, 10, 6, "high")],
    ),
    "order_timeline_violations": (
        {
            "src_orders": [
                order(
                    "back",
                    None,
                    "c",
                    *(
                        f"2017-01-01 {time}"
                        for time in ("09:00", "08:30", "07:30", "05:30")
                    ),
                ),
                order("tied", "delivered", "c", *["2017-01-01"] * 4),
                order("timeless", "delivered"),
            ]
        },
        [
            ("back", "approval_before_purchase", 0.5),
            ("back", "carrier_before_approval", 1.0),
            ("back", "delivery_before_carrier", 2.0),
            ("back", "delivery_before_purchase", 3.5),
            ("back", "time_without_delivered", None),
            ("timeless", "delivered_without_time", None),
        ],
    ),
    "city_spelling_map": (
        {
            "raw_geo": [
                ("1", None, None, city, "sp")
                for city in ("Itú", "Itú", " ITU  ", "Ito", None)
            ],
            "src_customers": [("c", "buyer", None, "itu", "SP")],
            "src_sellers": [("s", None, "itu", "SP")],
        },
        [
            ("SP", " ITU  ", "itu", "Itú", 1),
            ("SP", "Ito", "ito", "Ito", 1),
            ("SP", "Itú", "itu", "Itú", 2),
            ("SP", "itu", "itu", "Itú", 2),
        ],
    ),
    "duplicate_review_keys": (
        {
            "raw_reviews": [
                *[("same", "o", "5"), (None, "o", "5")] * 2,
                ("single", "o", "5"),
                ("x" * 32 + "a", "o" * 33, "5"),
                ("x" * 32, "o" * 32, "5 "),
            ]
        },
        [("same", 2, 1, 1, 1), ("x" * 32, 2, 2, 1, 2)],
    ),
    "check_strict_casts": (
        {
            "raw_reviews": [
                ("r", "o", " +5 ", None, None, "2018-02-28T10:00:00.5", "2018-02-30"),
                ("r", "o", "2147483648", None, None, "2018-02-28", ""),
                ("r", "o", "4.0"),
            ]
        },
        [
            ("review_answer_timestamp", 1, 0, 2, "", "FAIL"),
            ("review_creation_date", 1, 2, 0, None, "PASS"),
            ("review_score", 0, 1, 2, "2147483648", "FAIL"),
        ],
    ),
}

# Reports that emit a row for every date, column or check: name -> (input tables, row count, rows to spot-check).
LONG_CASES = {
    "daily_revenue_trend": (
        SALES,
        1_096,
        [
            (date(2016, 1, 1), 1, 14, 14, 14, None),
            (date(2016, 1, 7), 0, 0, 14, 14, None),
            (date(2016, 1, 8), 0, 0, 0, 14, None),
            (date(2016, 1, 1) + timedelta(364), 0, 0, 0, 25, 14),
            (date(2017, 1, 1), 0, 0, 0, 0, 0),
            (date(2018, 12, 31), 1, 0, 0, 0, 0),
        ],
    ),
    "check_foreign_keys": (
        SALES,
        9,
        [
            ("items_orders", 8, 0, 1, 1, "INFO"),
            ("items_sellers", 8, 1, 0, 0, "INFO"),
            ("orders_customers", 5, 0, 5, 1, "INFO"),
            ("payments_orders", 0, 0, 0, 0, "INFO"),
        ],
    ),
    "check_calendar_coverage": (
        SALES,
        9,
        [
            ("dim_order", "purchase_date_key", 5, 0, 1, 20151231, 20160509, "FAIL"),
            ("fact_sale", "sale_date_key", 8, 2, 1, 20160101, 20190101, "FAIL"),
            ("fact_payment", "payment_date_key", 0, 0, 0, None, None, "PASS"),
        ],
    ),
    "dim_date_widened": (
        SALES,
        1_098,
        [
            (date(2015, 12, 31), 20151231, 31, 4, 12, 4, 2015, False, False),
            (date(2019, 1, 1), 20190101, 1, 2, 1, 1, 2019, False, True),
        ],
    ),
    "profile_null_rates": (
        {
            "src_sellers": [
                ("a", None, None, " "),
                ("b", "1", None, ""),
                *((str(n), "1", "x", "\t") for n in range(18)),
            ]
        },
        52,
        [
            ("src_sellers", "seller_zip_code_prefix", 20, 1, 0, 5.0, "PASS"),
            ("src_sellers", "seller_city", 20, 2, 0, 10.0, "FAIL"),
            ("src_sellers", "seller_state", 20, 0, 2, 0.0, "PASS"),
            ("raw_geo", "geolocation_lat", 0, 0, 0, 0.0, "SKIP"),
        ],
    ),
    "check_primary_keys": (
        {
            "csv_records": make_csv_records(
                "payments", "a", "h", "o,1,,,", "o,1,,,", "o,2,,,", ",1,,,", ",1,,,"
            )
            + make_csv_records("payments", "b", "h", "o,01,,,")
            + make_csv_records("payments", "refused", "h", "o,2,,,", *["torn"] * 101)
        },
        9,
        [("payments", 6, 2, 1, "FAIL"), ("orders", 0, 0, 0, "PASS")],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    def bind_query_to_inputs(name):
        input_dir = write_tables(
            tmp_path_factory.mktemp(name), (CASES | LONG_CASES)[name][0]
        )
        return lambda session, _: catalog.get_all_queries()[name](session, input_dir)

    return submit_queries(
        spark,
        {
            name: bind_query_to_inputs(name)
            for name in get_selected_param_values(request, "name")
        },
        "",
    )


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(outcomes, name):
    _, rows = CASES[name]
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]
    assert collect_tuples(outcomes[name].result()) == expected


@pytest.mark.parametrize("name", LONG_CASES)
def test_long_report_matches_row_count_and_contains_expected_rows(outcomes, name):
    rows, (_, row_count, expected) = (
        collect_tuples(outcomes[name].result()),
        LONG_CASES[name],
    )
    assert len(rows) == row_count
    assert [row for row in expected if row not in rows] == []
