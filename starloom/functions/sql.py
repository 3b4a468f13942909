"""Pieces of DuckDB SQL for the ``sql`` modules, which restate each query so that tests can compare the two."""

from collections.abc import Iterable, Mapping

from starloom.functions import codes, dates


def format_string_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def date_key(time: str) -> str:
    return f"CAST(strftime({time}, '%Y%m%d') AS INTEGER)"


def month_key(time: str) -> str:
    return f"CAST(strftime({time}, '%Y%m') AS INTEGER)"


def in_calendar(time: str) -> str:
    return f"CAST({time} AS DATE) BETWEEN DATE '{dates.CALENDAR_START}' AND DATE '{dates.CALENDAR_END}'"


def is_holiday(time: str) -> str:
    return f"strftime({time}, '%m-%d') IN ({format_string_list(dates.HOLIDAYS)})"


def calendar_parts(time: str) -> str:
    return f"""day({time})::INTEGER AS day_of_month, isodow({time})::INTEGER AS day_of_week,
        month({time})::INTEGER AS month, quarter({time})::INTEGER AS quarter, year({time})::INTEGER AS year,
        isodow({time}) > 5 AS is_weekend"""


def day_series(first: str, last: str) -> str:
    return f"SELECT unnest(generate_series({first}, {last}, INTERVAL 1 DAY))::DATE AS full_date"


def hours(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


def days(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400e6) AS INTEGER)"


def total(amount: str) -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(20, 2))"


def state_label(state: str) -> str:
    return f"coalesce(upper({state}), 'Unknown')"


def region(state: str) -> str:
    cases = (
        f"WHEN upper({state}) IN ({format_string_list(states)}) THEN '{name}'"
        for name, states in codes.REGIONS.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'Unknown' END"


def describe_code(code: str, descriptions: Mapping[str, str]) -> str:
    cases = (f"WHEN '{value}' THEN '{text}'" for value, text in descriptions.items())
    return f"CASE {code} {' '.join(cases)} ELSE '' END"


def read_integer(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)"


def read_time(text: str) -> str:
    spelling = r"^\s*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?)\s*$"
    return f"TRY_CAST(regexp_extract({text}, '{spelling}', 1) AS TIMESTAMP)"


def haversine_km(a: str, b: str) -> str:
    return f"""2 * 6371 * asin(sqrt(sin(radians({b}.lat - {a}.lat) / 2) ^ 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({b}.lng - {a}.lng) / 2) ^ 2))"""


CALENDAR = day_series(f"DATE '{dates.CALENDAR_START}'", f"DATE '{dates.CALENDAR_END}'")
REVENUE = total("price + freight_value")
IS_DELIVERED = "coalesce(order_status = 'delivered', false)"
IS_TERMINAL = (
    "coalesce(order_status IN ('delivered', 'unavailable', 'canceled'), false)"
)
IS_ABANDONED = "coalesce(order_status IN ('unavailable', 'canceled'), false)"
IS_LATE = (
    "coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)"
)
DELIVERY_DAYS = days("order_purchase_timestamp", "order_delivered_customer_date")
DAYS_OVERDUE = days("order_estimated_delivery_date", "order_delivered_customer_date")
DELAY_DAYS = f"CASE WHEN {DAYS_OVERDUE} < 0 THEN 0 ELSE {DAYS_OVERDUE} END"
VOLUME = "product_length_cm * product_height_cm * product_width_cm"
SIZE_BUCKET = f"""CASE WHEN {VOLUME} IS NULL THEN 'Unknown' WHEN {VOLUME} < 1000 THEN 'Small'
    WHEN {VOLUME} < 10000 THEN 'Medium' WHEN {VOLUME} < 50000 THEN 'Large' ELSE 'XLarge' END"""
SCORE_LABEL = "CASE WHEN review_score > 0 THEN ['Poor', 'Poor', 'Average', 'Good', 'Excellent'][review_score] END"
