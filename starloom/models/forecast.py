"""Forecast daily orders per customer state.

Most states have too few daily orders to estimate a trend or weekly seasonality. Both are therefore estimated
nationally, and the forecast is allocated to states by their historical share. All history is used, with weights
that decay with age.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_diff, floor, lit, posexplode

from starloom.functions import dates
from starloom.functions.orders import PURCHASED_AT
from starloom.models import training
from starloom.scratch import materialize
from starloom.sources.tables import TableFolder
from starloom.warehouse.parties import with_state

FIRST_DAY = date(2018, 9, 3)
DAYS_PER_WEEK = 7


def forecast_orders(
    orders: DataFrame,
    customers: DataFrame,
    output: TableFolder,
    start_date: date = FIRST_DAY,
    horizon_weeks: int = 4,
    decay_weeks: float = 26,
) -> DataFrame:
    """Fit on purchases before ``start_date`` and write ``forecast`` (including actuals) and ``metrics``.

    A week that is ``decay_weeks`` old gets one eighth of the latest week's weight. Weights never reach zero.
    """
    offset = col("offset")
    orders_with_state = with_state(
        orders.dropna(subset=[PURCHASED_AT]), customers, "customer"
    )
    days_from_start = date_diff(dates.to_calendar_date(PURCHASED_AT), lit(start_date))
    daily_counts = materialize(
        orders_with_state.groupBy("state", days_from_start.alias("offset")).count(),
        "daily-orders",
    )

    history = daily_counts.filter(offset < 0)
    totals_by_day = dict(history.groupBy("offset").agg(F.sum("count")).collect())
    national_counts = np.zeros(
        (-(min(totals_by_day, default=-1) // DAYS_PER_WEEK), DAYS_PER_WEEK)
    )
    national_counts.flat[list(totals_by_day)] = list(totals_by_day.values())
    factors = _forecast_national_orders(
        national_counts,
        _decay_weight(np.arange(len(national_counts))[::-1], decay_weeks),
        horizon_weeks,
    )

    weighted_count = col("count") * _decay_weight(
        floor((-offset - 1) / DAYS_PER_WEEK), decay_weeks
    )
    state_totals = history.groupBy("state").agg(
        F.sum(weighted_count).alias("past_orders")
    )
    last_week = daily_counts.filter(offset.between(-DAYS_PER_WEEK, -1)).select(
        "state", offset + DAYS_PER_WEEK, "count"
    )
    comparison = (
        state_totals.select(
            "*", posexplode(lit(factors.tolist())).alias("offset", "factor")
        )
        .withColumns(
            {
                "forecast_orders": col("past_orders") * col("factor"),
                "weekday": offset % DAYS_PER_WEEK,
            }
        )
        .join(
            daily_counts.withColumnRenamed("count", "actual_orders"),
            ["state", "offset"],
            "left",
        )
        .join(
            last_week.toDF("state", "weekday", "repeated_orders"),
            ["state", "weekday"],
            "left",
        )
        .fillna(0)
        .withColumn("full_date", date_add(lit(start_date), offset))
    )
    forecast = output.replace(
        "forecast",
        comparison.select(
            "state", "full_date", "actual_orders", "forecast_orders", "repeated_orders"
        ),
    )
    errors = forecast.agg(
        F.sum((forecast.forecast_orders - forecast.actual_orders) ** 2).alias(
            "model_squared_error"
        ),
        F.sum((forecast.repeated_orders - forecast.actual_orders) ** 2).alias(
            "repeated_week_squared_error"
        ),
    )
    training.report_metrics(output, errors.first().asDict())
    return forecast.drop("repeated_orders")


def _decay_weight(
    age_weeks: np.ndarray | Column, decay_weeks: float
) -> np.ndarray | Column:
    return (1 + age_weeks / decay_weeks) ** -3.0


def _forecast_national_orders(
    history: np.ndarray, weights: np.ndarray, horizon_weeks: int
) -> np.ndarray:
    """Forecast daily orders per weighted historical order, using a linear weekly trend split by weekday share."""
    weekly_totals = history.sum(axis=1)
    if not weekly_totals.any():
        return np.zeros(horizon_weeks * DAYS_PER_WEEK)
    # Fit a slope only if the weeks with orders outnumber the forecast weeks; otherwise it would mostly fit noise.
    degree = int(np.count_nonzero(weekly_totals) > horizon_weeks)
    trend = np.polyfit(
        np.arange(-weekly_totals.size, 0), weekly_totals, degree, w=np.sqrt(weights)
    )
    weekly_forecast = np.maximum(np.polyval(trend, np.arange(horizon_weeks)), 0)
    return (
        np.outer(weekly_forecast, weights @ history).ravel()
        / (weights @ weekly_totals) ** 2
    )
