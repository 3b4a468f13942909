"""Tests for loading CSV files from disk. All malformed records are synthetic."""

import csv
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starloom import schemas
from starloom.errors import ErrorBudgetExceeded, JobError
from starloom.sources import queries
from starloom.sources.csv_archive import unpack_records
from starloom.sources.csv_files import (
    load_csv,
    load_inbox,
    load_layout,
    raise_on_rejected_files,
)
from starloom.sources.tables import TableFolder
from starloom.streaming.queries import stream_csv_ingest
from starloom.streaming.source_feeds import csv_ingest
from tests.marketplace import make_csv_records, write_tables
from tests.support import table, collect_tuples, create_isolated_session

NOTES_SCHEMA = schemas.columns(zip=schemas.TEXT, count=schemas.INT, note=schemas.TEXT)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture
def small_splits(spark):
    """Return a session with a 2 KB input split size, so even small files are read by multiple tasks."""
    return create_isolated_session(spark, {"spark.sql.files.maxPartitionBytes": "2k"})


@pytest.mark.parametrize(
    "session, line_breaks",
    [("spark", ["\n", "\r\n"]), ("small_splits", ["\n", "\r\n"]), ("small_splits", [])],
    ids=["read whole", "split inside records", "split between lines"],
)
def test_random_text_round_trips_across_line_endings_and_quoting(
    request, tmp_path, session, line_breaks
):
    spark = request.getfixturevalue(session)
    rng = random.Random(7)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        *line_breaks,
        "\r",
        "\\",
        "#",
        "é",
        "😀",
        "\t",
        "'",
        "\x00",
        "\ufeff",
        "\uffff",
    ]
    texts = [
        "".join(rng.choices(tokens, k=rng.randrange(4))) or None for _ in range(2_700)
    ]
    rows = list(zip(texts[::3], texts[1::3], texts[2::3]))
    rows.append(("01037", "".join(["x" * 9, *line_breaks]) * 1_200, "null"))

    def format_field(value):
        value = value or ""
        needs_quotes = set(value) & set(',"\r\n') or rng.random() < 0.3
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def render_csv(*line_endings):
        lines = [
            '\ufeff"x",y,z',
            "",
            *(",".join(map(format_field, row)) for row in rows),
        ]
        return "".join(line + rng.choice(line_endings) for line in lines)

    contents = {
        "lf.csv": render_csv("\n")[:-1],
        "crlf.csv": render_csv("\r\n"),
        "mixed.csv": render_csv("\n", "\r\n"),
    }
    result = load_csv(
        spark, write_files(tmp_path, contents), schemas.to_string_schema(NOTES_SCHEMA)
    )

    assert Counter(collect_tuples(result.rows)) == Counter(rows * 3)
    assert result.bad_records.isEmpty()


def test_bad_records_are_quarantined_with_file_reason_and_text(spark, tmp_path):
    malformed_csv = (
        'zip,count,note\r\n01,1,fine\r\n\r\n02,two," a,b"\r\n03,3\r\n04,4,x,y\r\n'
    )
    contents = {"a b+%.csv": malformed_csv, "none.csv": "header"}
    result = load_csv(
        spark, write_files(tmp_path, contents), NOTES_SCHEMA, error_budget=3
    )

    assert collect_tuples(result.rows) == [("01", 1, "fine")]
    assert collect_tuples(result.files) == [
        ("a b+%.csv", 1, 3, 3, True, 1),
        ("none.csv", 0, 0, 3, True, 0),
    ]
    assert collect_tuples(result.bad_records) == [
        ("a b+%.csv", "unreadable count", '02,two," a,b"'),
        ("a b+%.csv", "wrong number of fields", "03,3"),
        ("a b+%.csv", "wrong number of fields", "04,4,x,y"),
    ]


def test_multiline_mode_does_not_change_result(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": 'h\n01,1,"a,b"\r\n\n  \n"a"b,2,c\n03,x,d"\n', "none.csv": "h"},
    )

    plain_result, multiline_result = (
        load_csv(spark, folder, NOTES_SCHEMA, 3, multiline)
        for multiline in (False, True)
    )

    assert collect_tuples(multiline_result.rows) == [("01", 1, "a,b")]
    for attr in ("rows", "bad_records", "files"):
        assert collect_tuples(getattr(plain_result, attr)) == collect_tuples(
            getattr(multiline_result, attr)
        )


def test_error_lists_all_rejected_files_and_other_files_load(folder, tmp_path):
    sources = [
        schemas.Source(
            layout, f"{layout}_notes", NOTES_SCHEMA, ("zip",), error_budget=2
        )
        for layout in ("new", "old")
    ]
    contents = {
        "new/within.csv": "h\n01,1,kept\ntorn\ntorn\n",
        "new/over.csv": "h\n02,2,lost\ntorn\ntorn\ntorn\n",
        "old/worse.csv": "h\ntorn\ntorn\ntorn\ntorn\n",
    }
    report = load_inbox(write_files(tmp_path / "inbox", contents), folder, sources)

    assert collect_tuples(folder.read("new_notes")) == [("01", 1, "kept")]
    assert folder.read("quarantine/new").count() == 5
    with pytest.raises(
        ErrorBudgetExceeded,
        match=r"new/over.csv: 3 bad records.*\nold/worse.csv: 4 bad records",
    ):
        raise_on_rejected_files(report)


def test_missing_inbox_fails_without_writing_tables(folder, tmp_path):
    with pytest.raises(JobError, match="there is no inbox"):
        load_inbox(f"{tmp_path}/inbx", folder, [schemas.SOURCES["items"]])
    assert folder.names() == []


@pytest.mark.parametrize("note", ["a,b", "a\n01,1,looks like a record\nb"])
def test_large_file_is_read_in_parallel_despite_stray_quote(
    small_splits, tmp_path, note
):
    records = [
        "zip,count,note",
        '02,0,a 12" pipe',
        *(f'01,{i},"{note}"\r\n' for i in range(500)),
        "torn",
    ]
    result = load_csv(
        small_splits,
        write_files(tmp_path, {"large.csv": "\r\n".join(records)}),
        NOTES_SCHEMA,
    )

    assert collect_tuples(result.rows) == [
        *(("01", i, note) for i in range(500)),
        ("02", 0, 'a 12" pipe'),
    ]
    assert collect_tuples(result.bad_records, "file_name", "record_text") == [
        ("large.csv", "torn")
    ]
    assert len(result.rows.inputFiles()) > 3


def test_large_archived_file_is_unpacked_into_parts_sharing_one_error_budget(
    spark, tmp_path
):
    source = schemas.Source(
        "categories", "categories", schemas.CATEGORIES, (), error_budget=3
    )
    records = make_csv_records(
        "categories", "long.csv", "pt,en\r", *(f"pt{i},en\r" for i in range(30))
    )
    records += make_csv_records(
        "categories", "torn.csv", "pt,en", *(["pt,en"] * 9 + ["torn"]) * 4
    )
    unpack_records(
        table(spark, schemas.CSV_RECORDS, records),
        f"{tmp_path}/inbox",
        records_per_part=10,
    )

    result = load_layout(spark, f"{tmp_path}/inbox", source)

    assert len(list(tmp_path.rglob("file_name=long.csv/*/part-*"))) == 4
    assert collect_tuples(result.files) == [
        ("long.csv", 30, 0, 3, True, 30),
        ("torn.csv", 36, 4, 3, False, 0),
    ]
    assert collect_tuples(result.rows) == sorted((f"pt{i}", "en") for i in range(30))


def test_unclosed_quote_counts_as_one_bad_record_and_does_not_bypass_error_budget(
    spark, tmp_path
):
    items = [f"o{i},1,p,s,,1,1" for i in range(501)] + ["torn"] * 200
    payments = [
        f'o{i},1,"a 12"" pipe",1,1' if i == 200 else f"o{i},1,,1,1" for i in range(300)
    ]
    items.insert(1, 'o,1,"p,s,,1,1')
    payments.insert(1, 'o,1,"boleto,1,1')
    archive = make_csv_records("items", "a.csv", "h", *items) + make_csv_records(
        "payments", "b.csv", "h", *payments
    )
    source_dir = write_tables(tmp_path / "sources", {"csv_records": archive})
    plain_result = load_csv(
        spark,
        write_files(tmp_path / "plain", {"a.csv": "\n".join(["h", *items])}),
        schemas.ITEMS,
        100,
    )

    assert collect_tuples(plain_result.files) == [("a.csv", 501, 201, 100, False, 0)]
    assert ("items", "a.csv", 501, 201, 100, False, 0) in collect_tuples(
        queries.csv_error_budget(spark, source_dir)
    )
    assert queries.csv_typed_load(spark, source_dir).count() == 501
    assert stream_csv_ingest(spark, source_dir).count() == 300


def test_very_wide_record_and_lines_between_stray_quotes_count_as_bad_records(
    spark, tmp_path
):
    lines = [
        "h",
        "01,1,a",
        "," * 25_000,
        '02,"2,b',
        "03,3,c",
        "04,4,d",
        '05,5,e"',
        "06,6,f",
    ]
    result = load_csv(
        spark, write_files(tmp_path, {"a.csv": "\n".join(lines)}), NOTES_SCHEMA
    )
    assert collect_tuples(result.files, "good_records", "bad_records") == [(2, 5)]
    assert collect_tuples(result.bad_records, "record_text") == [
        (lines[2],),
        ("\n".join(lines[3:7]),),
    ]


def reference_csv_records(lines):
    """Yield ``(text, fields)`` per record after the header; ``fields`` is None if Python's strict CSV reader fails."""
    offset = 0
    while offset < len(lines):
        reader = csv.reader((f"{line}\n" for line in lines[offset:]), strict=True)
        try:
            fields, line_count = next(reader), reader.line_num
        except csv.Error:
            fields, line_count = None, 1
        if offset and fields != []:
            yield "\n".join(lines[offset : offset + line_count]), fields
        offset += line_count


def test_malformed_csv_matches_sequential_parser_regardless_of_splits(
    spark, small_splits, tmp_path
):
    rng = random.Random(11)
    line_variants = [
        "a,b,c",
        "a,b,c",
        "",
        "  ",
        'a,"b',
        '",c',
        '"',
        'b",c',
        'b","c',
        '""',
        '"a"b,c,d',
        'a,"b",c',
        "x" * 60,
    ]
    lines = [
        *rng.choices(line_variants, k=3_000),
        *['"'] * 2_501,
        "a,b,c",
        '"',
        *["a,b,c"] * 900,
    ]
    folder = write_files(tmp_path, {"a.csv": "\n".join(lines)})
    records = list(reference_csv_records(lines))

    unsplit_result, split_result = (
        load_csv(session, folder, schemas.to_string_schema(NOTES_SCHEMA))
        for session in (spark, small_splits)
    )

    expected_rows = [
        tuple(field or None for field in row)
        for _, row in records
        if len(row or ()) == 3
    ]
    assert Counter(collect_tuples(split_result.rows)) == Counter(expected_rows)
    assert collect_tuples(split_result.bad_records, "record_text") == sorted(
        (text,) for text, row in records if len(row or ()) != 3
    )
    for attr in ("rows", "bad_records", "files"):
        assert collect_tuples(getattr(unsplit_result, attr)) == collect_tuples(
            getattr(split_result, attr)
        )


def test_archived_record_counts_reconcile_for_random_content(spark, tmp_path):
    rng = random.Random(12)
    texts = ["".join(rng.choices('a,,"\n ', k=rng.randrange(8))) for _ in range(2_000)]
    unpack_records(
        table(spark, schemas.CSV_RECORDS, make_csv_records("notes", "a", 'h"', *texts)),
        f"{tmp_path}/inbox",
    )

    result = load_csv(
        spark, f"{tmp_path}/inbox/layout=notes", schemas.to_string_schema(NOTES_SCHEMA)
    )

    ((good_count, bad_count),) = collect_tuples(
        result.files, "good_records", "bad_records"
    )
    assert (good_count, bad_count) == (result.rows.count(), result.bad_records.count())
    assert good_count + bad_count + texts.count("") == len(texts)
    unquoted_rows = [
        tuple(field or None for field in text.split(","))
        for text in texts
        if '"' not in text
    ]
    assert Counter(row for row in unquoted_rows if len(row) == 3) <= Counter(
        collect_tuples(result.rows)
    )


def test_multiline_record_does_not_skew_partitions_in_batch_or_stream(
    small_splits, tmp_path
):
    small_splits.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    small_splits.conf.set("spark.sql.shuffle.partitions", "16")
    small_splits.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = ["h", '00,0,"two\nlines"', *(f"01,{i},plain" for i in range(20_000))]
    inbox = write_files(tmp_path / "inbox", {"large.csv": "\n".join(lines)})
    job = csv_ingest(
        inbox,
        TableFolder(small_splits, f"{tmp_path}/out"),
        schemas.Source("notes", "notes", NOTES_SCHEMA, ()),
    )
    job.catch_up()

    for df in (load_csv(small_splits, inbox, NOTES_SCHEMA).rows, job.result()):
        assert collect_tuples(df) == [
            ("00", 0, "two\nlines"),
            *(("01", i, "plain") for i in range(20_000)),
        ]
        assert (
            df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
            < 8_000
        )
