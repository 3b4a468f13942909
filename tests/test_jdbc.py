"""Test the JDBC connector against an embedded, in-process Derby database."""

from dataclasses import replace
from datetime import date
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from starloom.errors import CopyFailed
from starloom.plans.staging import extract_table
from starloom.sources.jdbc import Database, partition_bounds_statement, rename_statement
from tests.support import table, collect_tuples


@pytest.fixture(scope="module")
def database(spark):
    return Database(
        spark,
        f"jdbc:derby:memory:{uuid4().hex};create=true",
        connections=3,
        chunk_rows=2,
    )


def test_publish_overwrites_rows_and_schema_and_preserves_values(spark, database):
    schema = "id bigint, text string, amount decimal(10,2), at timestamp_ntz, day date, never date, flag boolean"
    populated_row = (
        1,
        "01 ção 😀 ",
        "-0.01",
        "2017-10-15 00:30:00.5",
        date(2016, 1, 1),
        None,
        True,
    )
    df = table(spark, schema, [populated_row, (2,)])
    database.execute(
        "CREATE TABLE things (legacy INT)", "INSERT INTO things VALUES (1)"
    )

    database.publish(df, "things")
    database.publish(df, "things")

    published_df = database.read_table("things", "id")
    assert published_df.dtypes == df.dtypes
    assert collect_tuples(published_df) == collect_tuples(df)


def test_duplicates_from_task_retries_are_never_published(spark, database, monkeypatch):
    original_write = DataFrameWriter.jdbc
    duplicate_flags = [True, False, True, True, True]

    def write_with_duplicates(writer, url, name, mode, properties):
        original_write(writer, url, name, mode, properties)
        if duplicate_flags.pop(0):
            original_write(writer, url, name, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicates)
    database.publish(spark.range(3), "numbers")
    with pytest.raises(
        CopyFailed, match="numbers: the database received 10 rows instead of 5"
    ):
        database.publish(spark.range(5), "numbers")

    assert collect_tuples(database.read_table("numbers")) == [(0,), (1,), (2,)]
    assert database.read_query(
        "SELECT tablename FROM sys.systables WHERE tablename LIKE '%DRAFT%'"
    ).isEmpty()


@pytest.mark.parametrize("connections", [1, 4, 20])
def test_partitioned_read_returns_each_row_once(database, connections):
    keys = ["", "a", "a", "a", "a ", "A", "d'Água", "z", None, None]
    table_name = f"keys_{connections}"
    values = ", ".join(
        "(NULL)" if key is None else "('{}')".format(key.replace("'", "''"))
        for key in keys
    )
    database.execute(
        f'CREATE TABLE {table_name} ("key" VARCHAR(10))',
        f"INSERT INTO {table_name} VALUES {values}",
    )

    df = replace(database, connections=connections).read_table(table_name, "key")

    assert sorted((key for key, in collect_tuples(df)), key=repr) == sorted(
        keys, key=repr
    )
    assert (df.select(spark_partition_id()).distinct().count() > 2) == (connections > 1)


def test_query_is_pushed_down_to_database(database):
    database.execute('CREATE TABLE sold ("id" INT, "n" INT)')
    database.execute("INSERT INTO sold VALUES (1, 2), (1, 3), (2, NULL), (3, 1)")
    query = 'SELECT "id", SUM("n") AS "n" FROM sold GROUP BY "id"'
    assert collect_tuples(
        database.read_query(query, database.key_ranges("sold", "id"))
    ) == [(1, 5), (2, None), (3, 1)]


def test_extract_casts_zip_codes_to_string_and_preserves_nulls(database, folder):
    database.execute('CREATE TABLE shops ("id" INT, "shop_zip_code" INT)')
    database.execute("INSERT INTO shops VALUES (1, 1037), (2, NULL)")
    assert collect_tuples(
        extract_table(database, "shops", "id", folder, "stg_shops")
    ) == [(1, "1037"), (2, None)]


def test_has_table_returns_false_for_missing_tables_and_propagates_other_errors(
    database,
):
    assert not database.has_table("nothing") and not database.has_table(
        "nowhere.nothing"
    )
    with pytest.raises(Py4JJavaError, match="Syntax error"):
        database.has_table("not a name")


def test_partition_bounds_use_a_single_sort():
    for url, modulo_expr in (
        ("jdbc:postgresql:x", "MOD(place, 5)"),
        ("jdbc:sqlserver:x", "place % 5"),
    ):
        statement = partition_bounds_statement(url, "id", "FROM t", 5)
        assert statement.count("ORDER BY") == 1 and statement.endswith(
            f"{modulo_expr} = 0"
        )


def test_rename_statement_matches_sql_dialect():
    assert (
        rename_statement("jdbc:postgresql:x", "dw.draft", "dw.final")
        == "ALTER TABLE dw.draft RENAME TO final"
    )
    assert (
        rename_statement("jdbc:sqlserver:x", "dw.draft", "dw.final")
        == "EXEC sp_rename 'dw.draft', 'final'"
    )


def test_repr_does_not_leak_credentials(spark):
    # This is a dummy password used only for testing.
    assert "swordfish" not in repr(
        Database(spark, "jdbc:x;password=swordfish", {"password": "swordfish"})
    )
