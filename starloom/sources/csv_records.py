"""Assemble CSV records from text lines, regardless of file size or input split boundaries.

Files are read as plain text, which Spark can split freely. A line that ends inside a quoted field starts a
multiline record that runs to the line that closes the field. If there is no well-formed closing line, the quote is
treated as stray: the opening line becomes a bad record on its own, and the following lines are parsed as usual.

Whether a line starts inside quotes depends on all preceding lines. However, each line can only preserve, set or
toggle the quote state, and the same holds for a whole split. These state transitions are first composed across
splits, using one row per split, and then each split is resolved in its own task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.functions import csv
from starloom.operators.joins import lookup_join
from starloom.scratch import materialize, materialize_with_ids

# Opening and closing quotes further apart than this are both treated and reported as stray quotes.
MAX_RECORD_BYTES = 2**28

_FILE_KEYS = ("file_name", "file")
_SPLIT_KEYS = (*_FILE_KEYS, "split")


def with_file_position(lines_df: DataFrame) -> DataFrame:
    """Add ``file`` (a hash of the file path) and ``split`` (the input split's byte offset) to a text scan."""
    return lines_df.withColumns(
        {
            "file": xxhash64("_metadata.file_path"),
            "split": col("_metadata.file_block_start"),
        }
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Group lines into records, each with its ``split`` and a ``line`` ID that increases within the split."""
    tagged_df = materialize(
        _with_record_start(
            materialize_with_ids(_with_quote_transitions(lines_df), "line")
        ),
        "csv-lines",
    )
    standalone_df = tagged_df.filter(isnull("start"))
    multiline_df = tagged_df.filter(isnotnull("start"))

    is_record = bool_or("closes_record") & (
        F.sum(octet_length("record_text") + 1) <= MAX_RECORD_BYTES
    )
    invalid_starts_df = (
        multiline_df.groupBy("file", "start")
        .agg(is_record.alias("is_record"))
        .filter(~col("is_record"))
    )
    multiline_df = lookup_join(multiline_df, invalid_starts_df, ["file", "start"])
    sorted_lines = sort_array(collect_list(struct("split", "line", "record_text")))
    text = array_join(sorted_lines["record_text"], "\n").alias("record_text")
    assembled_df = (
        multiline_df.filter(isnull("is_record"))
        .groupBy(*_FILE_KEYS, "start.split", "start.line")
        .agg(text)
    )
    single_line_df = standalone_df.select(*assembled_df.columns).union(
        multiline_df.filter(~col("is_record")).select(*assembled_df.columns)
    )
    return single_line_df.union(assembled_df)


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote state transition by parsing it both as a new record and as a quoted field's continuation.

    A non-null ``sets`` is the new state. Otherwise the state is toggled if ``flips`` is true and preserved if not.
    """
    as_continuation = concat(lit('"'), "record_text")
    opens = col("opens")
    continues = col("continues")
    closes = col("closes")
    quote_flags = {
        "opens": csv.ends_inside_quotes("record_text"),
        "continues": ~col("record_text").contains('"')
        | csv.ends_inside_quotes(as_continuation),
        "closes": col("record_text").contains('"')
        & csv.is_well_formed(csv.strip_trailing_cr(as_continuation)),
    }
    new_state = when(continues, when(opens, True)).when(~(closes & opens), opens)
    return lines_df.withColumns(quote_flags).withColumns(
        {"sets": new_state, "flips": closes & opens}
    )


def _with_record_start(lines_df: DataFrame) -> DataFrame:
    """Tag each line that begins or ends inside quotes with the ``start`` position of its record."""
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line")
    file_window = Window.partitionBy(*_FILE_KEYS).orderBy("split")
    lines_df = _accumulate_quote_transitions(lines_df, split_window)
    # Evaluate each split for both possible initial quote states.
    continuation_exprs, start_exprs = {}, {}
    for state, begins_in_quotes in (("out", False), ("in", True)):
        in_quotes = lag(_state(lit(begins_in_quotes)), default=begins_in_quotes).over(
            split_window
        )
        continuation_exprs[f"follows_{state}"] = in_quotes & (
            col("continues") | col("closes")
        )
        opening_position = when(
            col("opens") & ~col(f"follows_{state}"), struct("split", "line")
        )
        start_exprs[f"start_{state}"] = F.max(opening_position).over(split_window)
    lines_df = lines_df.withColumns(continuation_exprs).withColumns(start_exprs)

    last_line_aggs = (
        max_by(name, "line").alias(name)
        for name in ("sets", "flips", "start_out", "start_in")
    )
    splits_df = _accumulate_quote_transitions(
        lines_df.groupBy(*_SPLIT_KEYS).agg(*last_line_aggs), file_window
    )
    splits_df = splits_df.withColumn(
        "begins_inside", lag(_state(lit(False)), default=False).over(file_window)
    )
    previous_start = F.max(_select_by_quote_state("start")).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states_df = splits_df.select(
        *_SPLIT_KEYS, "begins_inside", previous_start.alias("earlier_start")
    )

    start = when(
        _select_by_quote_state("follows") | col("opens"),
        coalesce(_select_by_quote_state("start"), "earlier_start"),
    )
    closes_record = _select_by_quote_state("follows") & col("closes")
    resolved_df = lines_df.join(initial_states_df, list(_SPLIT_KEYS))
    return resolved_df.select(
        *_SPLIT_KEYS,
        "line",
        "record_text",
        start.alias("start"),
        closes_record.alias("closes_record"),
    )


def _accumulate_quote_transitions(
    transitions_df: DataFrame, order: WindowSpec
) -> DataFrame:
    """Compose the transitions up to and including each row. The resulting state is ``sets``, toggled if ``flips``."""
    parity_df = transitions_df.withColumn(
        "flipped", count_if("flips").over(order) % 2 == 1
    )
    base_state = (col("sets") != col("flips")) != col("flipped")
    cumulative_df = parity_df.withColumn(
        "sets", last(base_state, ignorenulls=True).over(order)
    )
    return cumulative_df.drop("flips").withColumnRenamed("flipped", "flips")


def _state(initial_state: Column) -> Column:
    return coalesce("sets", initial_state) != col("flips")


def _select_by_quote_state(prefix: str) -> Column:
    return when(col("begins_inside"), col(f"{prefix}_in")).otherwise(
        col(f"{prefix}_out")
    )
