"""Edge-case tests for the business rules, checked against hand-computed values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg

from starloom import schemas
from starloom.functions import (
    casts,
    codes,
    dates,
    orders,
    reviews,
    deterministic_uniform,
    text,
)
from tests.support import table, create_isolated_session

NOON = datetime(2018, 3, 1, 12)


def evaluate(spark, expression, schema, values):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return table(spark, schema, rows).select(expression).toArrow().column(0).to_pylist()


def assert_expression_results(spark, expression, schema, cases):
    assert dict(zip(cases, evaluate(spark, expression, schema, cases))) == cases


def spans(*hour_offsets):
    return [
        (NOON, None if offset is None else NOON + timedelta(hours=offset))
        for offset in hour_offsets
    ]


def test_elapsed_days_are_floored(spark):
    intervals = spans(0, 2, -2, 23, 24, -24, -25, -1e-6, None)
    days = evaluate(
        spark,
        dates.elapsed_days("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        intervals,
    )
    assert days == [0, 0, -1, 0, 1, -1, -2, -1, None]


def test_null_delivery_timestamp_is_not_late_and_has_null_delay(spark):
    lateness = array(
        orders.is_late().cast("int"), orders.delivery_measures()["delay_days"]
    )
    schema = f"{orders.ESTIMATED_DELIVERY_AT} timestamp_ntz, {orders.DELIVERED_AT} timestamp_ntz"
    assert evaluate(spark, lateness, schema, spans(-2, 0, 2, 49, None)) == [
        [0, 0],
        [0, 0],
        [1, 0],
        [1, 2],
        [0, None],
    ]


def test_durations_ignore_daylight_saving_in_session_time_zone(spark):
    sao_paulo_session = create_isolated_session(
        spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}
    )
    dst_gap_rows = [("2017-10-14 23:00", "2017-10-15 00:30")]
    assert evaluate(
        sao_paulo_session,
        dates.elapsed_hours("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        dst_gap_rows,
    ) == [1.5]


def test_date_keys_and_month_arithmetic(spark):
    assert_expression_results(
        spark,
        dates.date_key("t"),
        "t timestamp_ntz",
        {"2018-12-31 23:59:59.999": 20181231, None: None},
    )
    next_month = dates.month_number_to_key(dates.month_number("d") + 1)
    assert_expression_results(
        spark,
        next_month,
        "d date",
        {date(2017, 11, 30): 201712, date(2017, 12, 1): 201801},
    )


def test_size_bucket_upper_bounds_are_exclusive(spark):
    volumes = [999.0, 1000.0, 10000.0, 50000.0, None, float("nan")]
    buckets = evaluate(spark, codes.size_bucket("v"), "v double", volumes)
    assert buckets == ["Small", "Medium", "Large", "XLarge", "Unknown", "Unknown"]


def test_state_region_ignores_case_but_not_whitespace(spark):
    cases = {
        "sp": "Southeast",
        "DF": "Center-West",
        "TO": "North",
        "SE": "Northeast",
        "RS": "South",
    }
    assert_expression_results(
        spark,
        codes.state_region("s"),
        "s string",
        cases | dict.fromkeys(["SP ", "XX", None], "Unknown"),
    )
    assert len({state for states in codes.REGIONS.values() for state in states}) == 27


def test_labels_for_unmapped_codes(spark):
    score_cases = {
        0: None,
        1: "Poor",
        2: "Poor",
        3: "Average",
        4: "Good",
        5: "Excellent",
        6: None,
        None: None,
    }
    assert_expression_results(spark, codes.score_label("s"), "s int", score_cases)
    payment_type_cases = {
        "voucher": "Phiếu giảm giá / mã khuyến mãi",
        "Voucher": "",
        None: "",
    }
    assert_expression_results(
        spark,
        codes.describe_code("t", codes.PAYMENT_TYPES),
        "t string",
        payment_type_cases,
    )


def test_empty_message_counts_as_comment(spark):
    assert_expression_results(
        spark,
        reviews.has_comment(),
        f"{reviews.MESSAGE} string",
        {"": True, None: False},
    )


def test_parse_integer_parses_valid_values_and_nulls_invalid_ones(spark):
    valid_cases = {"5": 5, " +03\r\n": 3, "-2147483648": -(2**31)}
    invalid_values = ["", "4.5", "4.0", "1e1", "5 5", "2147483648", "٥", "\x005", None]
    assert_expression_results(
        spark,
        casts.parse_integer("s"),
        "s string",
        valid_cases | dict.fromkeys(invalid_values),
    )


def test_parse_timestamp_parses_valid_values_and_nulls_invalid_ones(spark):
    valid_cases = {
        "2016-02-29": datetime(2016, 2, 29),
        " 2018-03-01T12:00:00.25 ": NOON + timedelta(seconds=0.25),
    }
    invalid_values = [
        "2018",
        "2018-02-30",
        "01/03/2018",
        "0000-00-00 00:00:00",
        "2018-03-01 25:00:00",
        "today",
        "",
    ]
    assert_expression_results(
        spark,
        casts.parse_timestamp("s"),
        "s string",
        valid_cases | dict.fromkeys(invalid_values),
    )


@pytest.mark.parametrize(
    "data_type, junk",
    [
        (schemas.INT, [" 1", "1.0", "1\n"]),
        (schemas.DOUBLE, ["NaN", "Infinity", "1d", "1,5", "1.2.3"]),
        (schemas.AMOUNT, ["100000000", "R$ 1", "1,50"]),
        (
            schemas.TIMESTAMP,
            ["2018-03-01", "2018-03-01T12:00:00", "2018-13-01 00:00:00"],
        ),
    ],
)
def test_parse_field_returns_null_for_invalid_or_noncanonical_values(
    spark, data_type, junk
):
    assert_expression_results(
        spark, casts.parse_field("s", data_type), "s string", dict.fromkeys(junk)
    )


def test_strict_cast_fails_on_invalid_value_but_allows_null(spark):
    strict_cast = casts.fail_on_cast_error("s", casts.parse_integer("s"))
    assert_expression_results(spark, strict_cast, "s string", {"4": 4, None: None})
    with pytest.raises(Exception, match="cannot convert s: four"):
        evaluate(spark, strict_cast, "s string", ["four"])


def test_normalizes_case_accents_unicode_form_and_spaces(spark):
    variants = dict.fromkeys(
        ["São Paulo", "Sa\u0303o Paulo", " SA\u0303O   PAULO ", "sao paulo"],
        "sao paulo",
    )
    assert_expression_results(
        spark,
        text.normalize_text("s"),
        "s string",
        variants | {"a\tb": "a\tb", "  ": "", None: None},
    )


def test_tokenization_preserves_accents_and_emoji(spark):
    assert_expression_results(
        spark,
        text.words("s"),
        "s string",
        {"NÃO chegou!!\n😠": ["não", "chegou", "😠"], "...": []},
    )


def test_deterministic_uniform_has_expected_range_and_mean(spark):
    value = deterministic_uniform("id")
    minimum, mean, maximum = (
        spark.range(20_000).agg(F.min(value), avg(value), F.max(value)).first()
    )
    assert (minimum, mean, maximum) == pytest.approx((0, 0.5, 1), abs=0.01)
