"""Unpack CSV files from an archive table, which has one row per record, into an inbox directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    floor,
    lit,
    transform,
    when,
)

from starloom.functions import csv
from starloom.functions.codes import label
from starloom.schemas import SOURCES
from starloom.scratch import create_scratch_dir
from starloom.sources.tables import read_table

RECORDS_PER_PART = 100_000


def unpack_records(
    records_df: DataFrame,
    inbox_dir: str,
    split_by: Sequence[str] = (),
    records_per_part: int = RECORDS_PER_PART,
) -> None:
    """Write the records, in order, to ``layout=<layout>/file_name=<name>/part=<n>``.

    Large files are split into parts that can be written and read in parallel. A part without the original
    header gets one built from the layout's column names. ``split_by`` adds leading partition columns.
    """
    partition_cols = [*split_by, "layout", "file_name", "part"]
    records_df = records_df.withColumns(
        {
            "part": floor(col("record_no") / records_per_part),
            "record_text": _escape_record(col("record_text")),
        }
    )
    is_header = col("record_no") == 1

    original_header = when(
        is_header & col("record_text").rlike(r"\w"), col("record_text")
    ).alias("own_header")
    default_header = label(
        "layout",
        {layout: ",".join(source.schema.names) for layout, source in SOURCES.items()},
    )
    headers_df = (
        records_df.select(*partition_cols, original_header)
        .distinct()
        .groupBy(*partition_cols)
        .agg(coalesce(F.max("own_header"), default_header).alias("record_text"))
    )
    lines_df = records_df.filter(~is_header).unionByName(
        headers_df, allowMissingColumns=True
    )
    sorted_df = lines_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, asc_nulls_first("record_no")
    )
    sorted_df.select(*partition_cols, "record_text").write.partitionBy(
        *partition_cols
    ).text(inbox_dir)


def unpack_to_scratch_inbox(
    spark: SparkSession, source_dir: str, layouts: Sequence[str] = tuple(SOURCES)
) -> str:
    """Unpack the given layouts from the ``csv_records`` table into a scratch inbox and return its path."""
    inbox_dir = f"{create_scratch_dir(spark, 'csv')}/inbox"
    unpack_records(
        read_table(spark, source_dir, "csv_records").filter(
            col("layout").isin(*layouts)
        ),
        inbox_dir,
    )
    return inbox_dir


def _escape_record(record: Column) -> Column:
    """Escape an archived record so that its boundaries are preserved when it is written to a file.

    A record with malformed quotes becomes a single quoted field, so it parses as one bad record. Unquoted fields
    that contain a line break are quoted. The field values of well-formed records are unchanged.
    """
    text = csv.strip_trailing_cr(record)

    def quote_if_multiline(field: Column) -> Column:
        return when(
            field.contains("\n") & ~field.startswith('"'), csv.quote_field(field)
        ).otherwise(field)

    escaped = concat(
        array_join(transform(csv.split_raw_fields(text), quote_if_multiline), ","),
        lit("\r"),
    )
    return (
        when(~csv.is_well_formed(text), csv.quote_field(text))
        .when(text.contains("\n"), escaped)
        .otherwise(record)
    )
