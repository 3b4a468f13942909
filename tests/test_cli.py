"""End-to-end CLI tests, from files and databases to a published warehouse. Malformed records are synthetic."""

import csv
import json
import shutil
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import col

from starloom import cli, schemas
from starloom.incremental.orders import OrderTable
from starloom.incremental.sql import ORDERS_UPSERT
from starloom.sources.jdbc import Database
from starloom.sources.tables import read_table
from tests.marketplace import (
    EDGE_CASE_TABLES,
    ORDER_CHANGES,
    VALID_TABLES,
    coerce_rows,
    write_parquet,
    write_tables,
)
from tests.support import run_sql, collect_tuples


@pytest.fixture
def inbox(tmp_path):
    for layout, source in schemas.SOURCES.items():
        (tmp_path / "inbox" / layout).mkdir(parents=True)
        with open(
            tmp_path / "inbox" / layout / "export.csv",
            "w",
            newline="",
            encoding="utf-8-sig",
        ) as file:
            csv.writer(file).writerows(
                [
                    source.schema.names,
                    *coerce_rows(source.schema, VALID_TABLES[source.table]),
                ]
            )
    return tmp_path / "inbox"


@pytest.fixture
def database(spark):
    return Database(
        spark, f"jdbc:derby:memory:{uuid4().hex};create=true", connections=1
    )


def write_connection_file(tmp_path, database, tables):
    path = tmp_path / "database.json"
    path.write_text(
        json.dumps({"url": database.url, "connections": 1, "tables": tables})
    )
    return str(path)


def test_refresh_fails_on_validation_errors_but_keeps_output_tables(
    odd_dir, folder, caplog
):
    assert cli.main(["refresh", odd_dir, folder.root, "--retry-delay", "0"]) == 1
    error_message = caplog.records[-1].message
    failed_checks = collect_tuples(
        folder.read("validation_report").filter(col("status") == "FAIL"),
        "check_no",
        "table_name",
    )
    assert len(failed_checks) > 1
    assert all(
        f"\n{check_no}. {table_name}:" in error_message
        for check_no, table_name in failed_checks
    )
    assert folder.subfolder("dw").names() == sorted(schemas.WAREHOUSE)


def test_refresh_with_database_publishes_all_tables(
    odd_dir, database, folder, tmp_path
):
    connection_file = write_connection_file(tmp_path, database, {})
    assert (
        cli.main(["refresh", odd_dir, folder.root, "--database", connection_file]) == 1
    )
    for schema, table_names in (
        ("staging", schemas.STAGING),
        ("dw", schemas.WAREHOUSE),
    ):
        for name in table_names:
            assert collect_tuples(
                database.read_table(f"{schema}.{name}")
            ) == collect_tuples(folder.subfolder(schema).read(name))


def test_failed_publish_logs_table_name_and_keeps_existing_rows(
    database, folder, tmp_path, caplog
):
    database.execute(
        "CREATE TABLE staging.stg_geo (legacy INT)",
        "INSERT INTO staging.stg_geo VALUES (7)",
    )
    write_parquet(
        Path(folder.subfolder("staging").path("stg_geo")),
        schemas.GEO,
        [("01001", float("nan"))],
    )
    assert (
        cli.main(
            [
                "publish",
                folder.root,
                write_connection_file(tmp_path, database, {}),
                "--tables",
                "stg_geo",
            ]
        )
        == 1
    )
    assert "staging.stg_geo could not be published" in caplog.text
    assert collect_tuples(database.read_table("staging.stg_geo")) == [(7,)]


def test_load_and_ingest_are_idempotent(spark, sound_dir, inbox, folder):
    for _ in range(2):
        assert cli.main(["load", str(inbox), folder.root, "--layouts", "payments"]) == 0
        assert (
            cli.main(
                ["ingest", str(inbox / "payments"), folder.root, "--layout", "payments"]
            )
            == 0
        )
    expected_payments = collect_tuples(read_table(spark, sound_dir, "src_payments"))
    assert collect_tuples(folder.read("src_payments")) == expected_payments
    assert (
        collect_tuples(folder.read("stg_payments"), *schemas.PAYMENTS.names)
        == expected_payments
    )


def test_merge_upserts_incrementally_into_existing_table(odd_dir, folder, tmp_path):
    first_batch_dir = write_tables(
        tmp_path / "first", EDGE_CASE_TABLES | {"order_changes": ORDER_CHANGES[::2]}
    )
    second_batch_dir = write_tables(
        tmp_path / "later", {"order_changes": ORDER_CHANGES[1::2]}
    )
    for source_dir in (first_batch_dir, second_batch_dir):
        assert cli.main(["merge", "orders_upsert", source_dir, folder.root]) == 0
    assert collect_tuples(OrderTable(folder).read()) == collect_tuples(
        run_sql(odd_dir, ORDERS_UPSERT)
    )


def test_streams_run_by_name(odd_dir, folder, tmp_path):
    write_parquet(
        tmp_path / "items" / "0.parquet", schemas.ITEMS, EDGE_CASE_TABLES["src_items"]
    )
    command = ["stream", "daily_seller_revenue", str(tmp_path / "items"), folder.root]
    assert cli.main(command) == 1
    assert cli.main([*command, "--source", odd_dir]) == 0
    assert folder.read("set_aside").count() == 3


def test_strict_load_fails_on_invalid_values(odd_dir, folder):
    assert cli.main(["strict-reviews", odd_dir, folder.root]) == 1
    assert folder.names() == ["conversion_report"]


def test_queries_run_by_name(sound_dir, folder, capsys):
    assert cli.main(["query", "total_revenue", sound_dir]) == 0
    assert "631.50" in capsys.readouterr().out
    assert (
        cli.main(["query", "dim_paymenttype", sound_dir, "--output", folder.root]) == 0
    )
    assert folder.names() == ["dim_paymenttype", "result"]
