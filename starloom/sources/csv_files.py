"""Load CSV files, quarantining bad records and rejecting files that exceed their error budget.

An inbox has one directory per layout, named ``<layout>`` or ``layout=<layout>``. It contains either plain files
or one ``file_name=<name>`` directory per source file, holding part files that each start with the header.
The same parsing rules apply to files of any size, and every line ends up in a row, in quarantine or in a header.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    split,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from starloom import files, schemas
from starloom.errors import ErrorBudgetExceeded, JobError
from starloom.functions import casts, csv
from starloom.operators.aggregates import named, union_tables
from starloom.operators.joins import lookup_join
from starloom.schemas import Source
from starloom.scratch import materialize
from starloom.session import run_concurrently
from starloom.sources.csv_records import assemble_records, with_file_position
from starloom.sources.tables import TableFolder, create_local_df

LINES_SCHEMA = schemas.columns(record_text=schemas.TEXT)
# Split on line feeds only, to preserve carriage returns inside fields.
LINE_OPTIONS = {"lineSep": "\n"}
QUARANTINE_SCHEMA = schemas.columns(
    file_name=schemas.TEXT, problem=schemas.TEXT, record_text=schemas.TEXT
)

_FILE_SPLIT_SCHEMA = schemas.columns(
    file_name=schemas.TEXT, file=schemas.LONG, split=schemas.LONG
)


@dataclass(frozen=True)
class CsvLoadResult:
    """The result of loading one layout: typed rows, quarantined records and a report with one row per file."""

    rows: DataFrame
    bad_records: DataFrame
    files: DataFrame


def load_csv(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    error_budget: int | None = None,
    line_breaks: bool = False,
) -> CsvLoadResult:
    """Parse a directory's CSV files once. A file with more than ``error_budget`` bad records contributes no rows."""
    if not files.exists(spark, input_dir):
        return load_lines(
            create_local_df(
                spark, schemas.concat_schemas(LINES_SCHEMA, _FILE_SPLIT_SCHEMA)
            ),
            schema,
            error_budget,
        )
    is_partitioned = files.glob_exists(spark, f"{input_dir}/file_name=*")
    return load_lines(
        with_file_position(_scan_lines(spark, input_dir, is_partitioned)),
        schema,
        error_budget,
        is_partitioned,
        line_breaks,
    )


def load_lines(
    lines_df: DataFrame,
    schema: StructType,
    error_budget: int | None = None,
    trust_quotes: bool = False,
    line_breaks: bool = False,
) -> CsvLoadResult:
    """Parse the lines of complete CSV files. Requires ``file_name`` and the ``with_file_position`` columns.

    Two stray quotes can merge the records between them into one. Unless ``trust_quotes`` is set, a bad record
    therefore counts as one extra error for each continuation line that has the expected number of fields.

    Set ``line_breaks`` when multiline fields are expected. This saves a pass and never changes the result.
    """
    records_df = (
        None
        if line_breaks
        else _try_parse_single_line_records(lines_df, schema, trust_quotes)
    )
    if records_df is None:
        records_df = materialize(
            _parse_records(assemble_records(lines_df), schema, trust_quotes),
            "csv-records",
        )

    part_report_df = materialize(
        _build_part_report(records_df, error_budget), "csv-counts"
    )
    return CsvLoadResult(
        _drop_headers(
            records_df.filter(col("good") > 0), part_report_df.filter("accepted")
        ).select(*schema.names),
        _drop_headers(records_df.filter(col("bad") > 0), part_report_df).select(
            *QUARANTINE_SCHEMA.names
        ),
        part_report_df.filter("is_first").drop("file", "header_line", "is_first"),
    )


def load_layout(
    spark: SparkSession, inbox_dir: str, source: Source, budgeted: bool = True
) -> CsvLoadResult:
    """Parse the inbox files for one layout. The result is empty if there are none."""
    layout_dir = f"{inbox_dir}/{source.layout}"
    if not files.exists(spark, layout_dir):
        layout_dir = f"{inbox_dir}/layout={source.layout}"
    return load_csv(
        spark,
        layout_dir,
        source.schema,
        source.error_budget if budgeted else None,
        source.expects_line_breaks,
    )


def load_inbox(
    inbox_dir: str,
    target: TableFolder,
    sources: Sequence[Source],
    budgeted: bool = True,
) -> DataFrame:
    """Overwrite each source's table with the rows from its files and return the per-file report.

    Bad records are written to ``quarantine/<layout>`` and the report to ``csv_files``. A rejected file does not
    block the others; pass the report to ``raise_on_rejected_files`` to treat it as an error.
    """
    if not files.exists(target.spark, inbox_dir):
        raise JobError(
            f"there is no inbox at {inbox_dir}; loading it would empty the tables"
        )

    def load_source(source: Source) -> DataFrame:
        result = load_layout(target.spark, inbox_dir, source, budgeted)
        target.replace_all(
            {
                source.table: result.rows,
                f"quarantine/{source.layout}": result.bad_records,
            }
        )
        return result.files.select(lit(source.layout).alias("layout"), "*")

    return target.replace(
        "csv_files", union_tables(run_concurrently(target.spark, load_source, sources))
    )


def raise_on_rejected_files(file_report_df: DataFrame) -> None:
    """Raise a single ``ErrorBudgetExceeded`` listing all rejected files, if there are any."""
    rejected_df = file_report_df.filter("NOT accepted").orderBy("layout", "file_name")
    messages = [
        f"{row.layout}/{row.file_name}: {row.bad_records} bad records, {row.error_budget} allowed"
        for row in rejected_df.toLocalIterator()
    ]
    if messages:
        raise ErrorBudgetExceeded("\n".join(["files refused:", *messages]))


def _scan_lines(spark: SparkSession, input_dir: str, is_partitioned: bool) -> DataFrame:
    """Read a directory as text lines, each tagged with its source ``file_name``."""
    reader = spark.read.format("text").options(**LINE_OPTIONS)
    if is_partitioned:
        partitioned_schema = schemas.concat_schemas(
            LINES_SCHEMA, schemas.columns(file_name=schemas.TEXT)
        )
        return reader.load(input_dir, schema=partitioned_schema).fillna("", "file_name")
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return reader.load(input_dir, schema=LINES_SCHEMA).withColumn(
        "file_name", url_decode(encoded_name)
    )


def _try_parse_single_line_records(
    lines_df: DataFrame, schema: StructType, trust_quotes: bool
) -> DataFrame | None:
    """Parse and materialize one record per line. Return None if the same pass finds an unclosed quoted field."""
    unclosed_quotes = Observation()
    observed_df = lines_df.observe(
        unclosed_quotes, count_if(csv.ends_inside_quotes("record_text")).alias("lines")
    )
    numbered_df = observed_df.withColumn("line", monotonically_increasing_id())
    records_df = materialize(
        _parse_records(numbered_df, schema, trust_quotes), "csv-records"
    )
    return None if unclosed_quotes.get["lines"] else records_df


def _parse_records(
    records_df: DataFrame, schema: StructType, trust_quotes: bool
) -> DataFrame:
    """Parse each record into typed columns with ``good`` and ``bad`` counts. Empty records count as neither."""
    text = col("record_text")
    fields = col("fields")
    trimmed_df = records_df.withColumn("record_text", csv.strip_trailing_cr(text))
    tokenized_df = trimmed_df.withColumn(
        "fields", csv.split_raw_fields(text)
    ).withColumn(
        "texts",
        struct(
            *(
                csv.unquote_field(get(fields, index)).alias(name)
                for index, name in enumerate(schema.names)
            )
        ),
    )
    typed_df = tokenized_df.withColumns(
        {
            field.name: casts.parse_field(f"texts.{field.name}", field.dataType)
            for field in schema
        }
    )

    error_reason = when(fields.isNull(), "broken quotes").when(
        size(fields) != len(schema), "wrong number of fields"
    )
    for name in schema.names:
        error_reason = error_reason.when(
            casts.is_cast_failure(f"texts.{name}", name), f"unreadable {name}"
        )
    is_bad = isnotnull("problem") & (text != "")
    return typed_df.withColumn("problem", error_reason).select(
        *_FILE_SPLIT_SCHEMA.names,
        "line",
        *schema.names,
        "problem",
        when(is_bad, text).alias("record_text"),
        (isnull("problem") & (text != "")).cast("int").alias("good"),
        when(
            is_bad,
            1 if trust_quotes else 1 + _count_embedded_records(text, len(schema)),
        )
        .otherwise(0)
        .alias("bad"),
    )


def _count_embedded_records(record: Column, field_count: int) -> Column:
    def is_embedded_record(line: Column, index: Column) -> Column:
        return (index > 0) & (
            size(csv.split_raw_fields(csv.strip_trailing_cr(line))) == field_count
        )

    return size(F.filter(split(record, "\n"), is_embedded_record))


def _drop_headers(records_df: DataFrame, part_report_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        records_df, part_report_df.select("file", "header_line"), "file", "inner"
    )
    return joined_df.filter(col("line") != col("header_line"))


def _build_part_report(records_df: DataFrame, error_budget: int | None) -> DataFrame:
    """Return one row per physical ``file``, with its header line ID and the load statistics of its source file."""
    header = F.min(struct("split", "line", "good", "bad"))
    source_file_window = Window.partitionBy("file_name")
    counts = {f"{kind}_records": F.sum(kind) - header[kind] for kind in ("good", "bad")}
    is_accepted = (
        lit(True) if error_budget is None else col("bad_records") <= error_budget
    )
    return (
        records_df.groupBy("file_name", "file")
        .agg(header["line"].alias("header_line"), *named(counts))
        .withColumns({name: F.sum(name).over(source_file_window) for name in counts})
        .withColumns(
            {
                "is_first": col("file") == F.min("file").over(source_file_window),
                "error_budget": lit(error_budget).cast("int"),
                "accepted": is_accepted,
                "loaded_rows": when(is_accepted, col("good_records")).otherwise(0),
            }
        )
    )
