"""Declarative data quality checks, batched so that each table is scanned once regardless of its number of checks."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnull,
    lit,
    map_from_entries,
    struct,
)

from starloom.errors import ValidationFailed
from starloom.functions import ColumnOrName, money
from starloom.operators.aggregates import union_tables
from starloom.operators.dedup import find_duplicate_keys
from starloom.quality import verdicts
from starloom.schemas import TOTAL

log = logging.getLogger(__name__)

Outcome = tuple[Column, Column, Column]


@dataclass(frozen=True)
class Metric:
    """An aggregate over a table or, if ``repeated`` lists key columns, over its duplicate keys."""

    table: str
    aggregate: Column
    repeated: tuple[str, ...] = ()


@dataclass(frozen=True)
class Check:
    """A validation rule for the first metric's table. ``outcome`` maps metric values to (observed, total, status)."""

    kind: str
    name: str
    figures: Sequence[Metric]
    outcome: Callable[..., Outcome]

    @property
    def table(self) -> str:
        return self.figures[0].table


def expect_no_rows(
    table: str, condition: Column, name: str, kind: str = "count"
) -> Check:
    """Check that no row matches the condition. Rows where it evaluates to null do not match."""
    return Check(
        kind, name, [_rows(table, condition), _rows(table)], _zero_tolerance_outcome
    )


def expect_any_row(table: str, condition: Column, name: str) -> Check:
    """Check that at least one row matches the condition."""
    metrics = [_rows(table, condition), _rows(table)]
    return Check(
        "count",
        name,
        metrics,
        lambda found, total: (found, total, verdicts.fail_if(found == 0)),
    )


def not_null(table: str, column: str) -> Check:
    """Check that the column contains no nulls."""
    return expect_no_rows(table, isnull(column), f"{column} is never null", "not_null")


def expect_in_range(
    table: str, column: str, min_value: int, max_value: int | None = None
) -> Check:
    """Check that all values are within the inclusive bounds. Nulls pass."""
    if max_value is None:
        return expect_no_rows(
            table, col(column) < min_value, f"{column} is at least {min_value}", "range"
        )
    return expect_no_rows(
        table,
        ~col(column).between(min_value, max_value),
        f"{column} is from {min_value} to {max_value}",
        "range",
    )


def unique(table: str, *key_columns: str) -> Check:
    """Check that the key is unique. Reports the number of duplicate keys, not duplicate rows."""
    metrics = [Metric(table, count("*"), key_columns), _rows(table)]
    return Check(
        "unique",
        f"{', '.join(key_columns)} is unique",
        metrics,
        _zero_tolerance_outcome,
    )


def null_rate(
    table: str, column: str, limit_pct: Decimal = verdicts.NULL_LIMIT_PCT
) -> Check:
    """Fails if the column's share of nulls is strictly over the limit; skips an empty table."""
    return Check(
        "null_rate",
        f"{column} is at most {limit_pct}% null",
        [_rows(table, isnull(column)), _rows(table)],
        lambda found, total: (
            found,
            total,
            verdicts.rate_verdict(found, total, limit_pct),
        ),
    )


def profile(table: str, condition: Column, name: str) -> Check:
    """Report the number of rows matching the condition. Informational only; never fails."""
    metrics = [_rows(table, condition), _rows(table)]
    return Check(
        "profile",
        name,
        metrics,
        lambda found, total: (found, total, lit(verdicts.INFO)),
    )


def expect_same_row_count(
    table: str, source: str, source_filter: Column | None = None
) -> Check:
    """Check that the table's row count matches its source."""
    return Check(
        "row_count",
        f"row count matches {source}",
        [_rows(table), _rows(source, source_filter)],
        lambda actual, expected: (
            F.abs(actual - expected),
            actual,
            verdicts.fail_if(actual != expected),
        ),
    )


def expect_same_total(
    table: str,
    source: str,
    amount: ColumnOrName,
    tolerance_pct: Decimal = verdicts.MONEY_TOLERANCE_PCT,
) -> Check:
    """Check that the sum of ``amount`` matches between the table and its source, within the tolerance."""

    def compare_totals(actual: Column, expected: Column) -> Outcome:
        return (
            F.abs(actual - expected),
            expected,
            verdicts.totals_verdict(expected, actual, tolerance_pct),
        )

    metrics = [Metric(table, money.total(amount)), Metric(source, money.total(amount))]
    return Check("total", f"money total matches {source}", metrics, compare_totals)


def run_checks(
    checks: Sequence[Check], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per check, numbered from 1. ``read_table`` loads a table by name. Failed checks do not raise."""
    aggs_by_scan = defaultdict(list)
    report_rows = []
    for check_no, check in enumerate(checks, start=1):
        metric_values = []
        for index, metric in enumerate(check.figures):
            metric_id = f"{check_no}.{index}"
            aggs_by_scan[metric.table, metric.repeated] += [
                lit(metric_id),
                metric.aggregate.cast(TOTAL),
            ]
            metric_values.append(col("figures")[metric_id])
        observed, total, status = check.outcome(*metric_values)
        report_rows.append(
            struct(
                lit(check_no).alias("check_no"),
                lit(check.name).alias("check_name"),
                lit(check.table).alias("table_name"),
                observed.cast(TOTAL).alias("observed"),
                total.cast(TOTAL).alias("total"),
                status.alias("status"),
            )
        )

    def compute_metrics(table: str, key: tuple[str, ...]) -> DataFrame:
        df = find_duplicate_keys(read_table(table), key) if key else read_table(table)
        return df.agg(create_map(*aggs_by_scan[table, key]).alias("figures")).select(
            explode("figures")
        )

    metrics_df = union_tables(
        compute_metrics(table, key) for table, key in aggs_by_scan
    )
    metric_map_df = metrics_df.agg(
        map_from_entries(collect_list(struct("key", "value"))).alias("figures")
    )
    return metric_map_df.select(inline(array(*report_rows)))


def require_passed(report: DataFrame) -> None:
    """Log every check result, then raise a single ``ValidationFailed`` listing all failures, if any."""
    failures = []
    for check in sorted(report.collect(), key=lambda row: row.check_no):
        message = f"{check.check_no}. {check.table_name}: {check.check_name} (observed {check.observed} of {check.total})"
        log.log(
            logging.ERROR if check.status == verdicts.FAIL else logging.INFO,
            "%s %s",
            check.status,
            message,
        )
        if check.status == verdicts.FAIL:
            failures.append(message)
    if failures:
        raise ValidationFailed(
            "\n".join([f"{len(failures)} checks failed:", *failures])
        )


def _rows(table: str, condition: Column | None = None) -> Metric:
    return Metric(table, count("*") if condition is None else count_if(condition))


def _zero_tolerance_outcome(found: Column, total: Column) -> Outcome:
    return found, total, verdicts.fail_if(found > 0)
