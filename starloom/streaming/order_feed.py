"""Streaming jobs that consume the order change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, struct

from starloom import schemas
from starloom.functions import dates
from starloom.functions.orders import DELIVERED_AT, is_delivered, is_late, is_terminal
from starloom.incremental.changes import VERSION_COLUMNS
from starloom.operators.aggregates import named
from starloom.operators.joins import semi_join
from starloom.operators.ordering import Ranges, with_lag
from starloom.quality import verdicts
from starloom.scratch import materialize
from starloom.sources.keyed import KeyedTable
from starloom.sources.tables import TableFolder
from starloom.streaming.job import AppendTable, StreamJob, held, create_inbox_reader

LATE_AFTER_HOURS = 24

TRANSITIONS_SCHEMA = schemas.columns(
    order_id=schemas.TEXT,
    from_status=schemas.TEXT,
    to_status=schemas.TEXT,
    transition_count=schemas.LONG,
    total_hours=schemas.DOUBLE,
    max_hours=schemas.DOUBLE,
)


def order_states(inbox: str, target: TableFolder) -> StreamJob:
    """Build the job that maintains ``order_states``. Its result is the latest change per non-deleted order.

    The state is a running maximum, which Spark partially aggregates before the shuffle, so frequently updated
    orders do not cause skew. Deleted orders remain as tombstones so that a late change cannot restore them.
    """
    state = struct(
        *VERSION_COLUMNS,
        "is_deleted",
        "order_status",
        is_terminal().alias("is_terminal"),
        is_late().alias("is_late"),
    )
    latest_states = (
        _read_change_stream(inbox, target)
        .groupBy("order_id")
        .agg(F.max(state).alias("state"))
        .select("order_id", "state.*")
    )
    table = KeyedTable.at(target, "order_states", latest_states.schema, "order_id")

    def read_result() -> DataFrame:
        existing_orders = table.read().filter(~col("is_deleted"))
        return existing_orders.select(
            "order_id",
            "change_id",
            "changed_at",
            "order_status",
            "is_terminal",
            "is_late",
        )

    return StreamJob(
        latest_states,
        lambda batch, _: table.upsert(batch),
        read_result,
        target,
        "update",
    )


def feed_health(inbox: str, target: TableFolder) -> StreamJob:
    """Build the ``feed_health`` job: duplicates, late arrivals and missing delivery timestamps per change date."""
    is_delivery = is_delivered() & ~col("is_deleted")
    flags = {
        "late_changes": dates.elapsed_hours("changed_at", "received_at")
        > LATE_AFTER_HOURS,
        "delivered_changes": is_delivery,
        "missing_times": is_delivery & isnull(DELIVERED_AT),
    }
    change_date = dates.to_calendar_date("changed_at").alias("change_date")
    change_counts = (
        _read_change_stream(inbox, target)
        .groupBy(change_date, "change_id", *named(flags))
        .count()
    )

    def build_daily_report(changes: DataFrame) -> DataFrame:
        daily_counts = changes.groupBy("change_date").agg(
            F.sum("count").alias("row_count"),
            count("*").alias("change_count"),
            *(count_if(name).alias(name) for name in flags),
        )
        return daily_counts.withColumn(
            "status", verdicts.rate_verdict("missing_times", "delivered_changes")
        )

    seen_changes = KeyedTable.at(
        target, "seen_changes", change_counts.schema, "change_date", "change_id"
    )
    report = KeyedTable.at(
        target,
        "feed_health",
        build_daily_report(seen_changes.read()).schema,
        "change_date",
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        with held(batch):
            seen_changes.upsert(batch)
            batch_dates = [
                day for (day,) in batch.select("change_date").distinct().collect()
            ]
        # A batch spans few dates; filtering on them as literals lets the scan skip files with no matching rows.
        report.upsert(
            build_daily_report(
                seen_changes.read().filter(col("change_date").isin(batch_dates))
            )
        )

    return StreamJob(change_counts, write_batch, report.read, target, "update")


def status_transitions(inbox: str, target: TableFolder) -> StreamJob:
    """Build the job that maintains per-order status ``transitions``. Its result aggregates them across orders.

    A late change can split a status interval that was already counted, so the job stores the status history
    and uses it to recompute the transitions of every order in a batch.
    """
    changes = _read_change_stream(inbox, target).filter(
        ~col("is_deleted") & isnotnull("order_status")
    )
    changes = changes.select("order_id", *VERSION_COLUMNS, "order_status")
    history = AppendTable(target, "status_history", changes.schema)
    transitions = KeyedTable.at(target, "transitions", TRANSITIONS_SCHEMA, "order_id")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_changes = history.append(batch.distinct(), batch_id)
        affected_history = materialize(
            semi_join(history.read(), new_changes, "order_id"), "histories"
        )
        transitions.upsert(
            _aggregate_order_transitions(
                affected_history,
                Ranges.sample(affected_history, ["order_id", *VERSION_COLUMNS]),
            )
        )

    def read_result() -> DataFrame:
        return (
            transitions.read()
            .groupBy("from_status", "to_status")
            .agg(
                F.sum("transition_count").alias("transition_count"),
                (F.sum("total_hours") / F.sum("transition_count")).alias("avg_hours"),
                F.max("max_hours").alias("max_hours"),
            )
        )

    return StreamJob(changes, write_batch, read_result, target)


def _aggregate_order_transitions(changes: DataFrame, ranges: Ranges) -> DataFrame:
    """Compute the transition count and hours spent in the previous status, per order and status pair.

    A duplicate change sorts directly after the original and has the same status, so it never starts a new interval.
    """
    changes = with_lag(changes, "last_status", "order_status", "order_id", ranges)
    interval_starts = changes.filter(
        ~col("order_status").eqNullSafe(col("last_status"))
    )
    hours = dates.elapsed_hours("since", "changed_at")
    return (
        with_lag(interval_starts, "since", "changed_at", "order_id", ranges)
        .dropna(subset=["last_status"])
        .groupBy(
            "order_id",
            col("last_status").alias("from_status"),
            col("order_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transition_count"),
            F.sum(hours).alias("total_hours"),
            F.max(hours).alias("max_hours"),
        )
    )


def _read_change_stream(inbox: str, target: TableFolder) -> DataFrame:
    return create_inbox_reader(target.spark, schemas.ORDER_CHANGES).parquet(inbox)
