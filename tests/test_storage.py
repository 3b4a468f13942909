"""Table folders, keyed tables and scratch space."""

import logging
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from starloom import files, schemas, scratch
from starloom.session import default_settings, run_concurrently
from starloom.sources.keyed import KeyedTable
from tests.support import list_data_files, table, collect_tuples

KEY_VALUE_SCHEMA = schemas.columns(key=schemas.TEXT, value=schemas.INT)


@pytest.fixture
def keyed(spark, folder):
    keyed_table = KeyedTable.at(folder, "pairs", KEY_VALUE_SCHEMA, "key")
    keyed_table.replace(table(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 3)]))
    return keyed_table


def test_first_batch_overwrites_and_later_batches_append(spark, folder, caplog):
    folder.replace("pairs", spark.range(5))
    untyped_df = spark.range(1).select(lit("a").alias("key"), lit(None).alias("value"))
    batches = [
        untyped_df,
        table(spark, KEY_VALUE_SCHEMA, []),
        table(spark, KEY_VALUE_SCHEMA, [("b", 2), ("c", 3)]),
    ]

    with caplog.at_level(logging.INFO, "starloom"):
        folder.load_batches("pairs", batches[:2], KEY_VALUE_SCHEMA)
        caplog.clear()
        folder.load_batches("pairs", batches, KEY_VALUE_SCHEMA)

    assert folder.read_as_stored("pairs").schema == KEY_VALUE_SCHEMA
    assert collect_tuples(folder.read("pairs")) == [("a", None), ("b", 2), ("c", 3)]
    assert caplog.messages == [f"pairs: {count} rows written" for count in (1, 1, 3)]
    assert folder.load_batches("pairs", [], KEY_VALUE_SCHEMA).isEmpty()


def test_failed_write_preserves_old_table_and_successful_write_supersedes_it(
    spark, folder
):
    folder.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        folder.replace(
            "numbers", spark.range(9).select((1 / (col("id") - 8)).alias("share"))
        )
    assert collect_tuples(folder.read("numbers")) == [(0,), (1,), (2,)]
    assert [path.name for path in Path(folder.root).iterdir()] == ["numbers.parquet"]

    assert collect_tuples(
        folder.replace("numbers", folder.read("numbers").filter("id > 1"))
    ) == [(2,)]
    assert [
        spark.read.parquet(old_path).count() for old_path in folder.superseded_folders()
    ] == [3]


def test_find_matches_table_name_by_substring(folder):
    assert folder.find(["translation"]) is None
    for name in ("stg_categories", "z_translation", "Category_Name_map"):
        Path(folder.path(name)).mkdir(parents=True)
    assert folder.find(["translation", "category_name"]) == "Category_Name_map"


def test_upsert_replaces_all_rows_for_matching_keys_without_rewriting_files(
    spark, keyed
):
    files_before = list_data_files(keyed.path)
    keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [("a", 4), ("c", 5)]))
    keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [("c", 6), ("c", 7)]))

    assert collect_tuples(keyed.read()) == [("a", 4), ("b", 3), ("c", 6), ("c", 7)]
    assert collect_tuples(keyed.rows_for(table(spark, "key string", zip("aabz")))) == [
        ("a", 4),
        ("b", 3),
    ]
    assert files_before < list_data_files(keyed.path)


def test_upsert_interrupted_before_commit_preserves_previous_state(
    spark, keyed, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move", Mock(side_effect=KeyboardInterrupt))
        keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [("a", 9), ("z", 9)]))
    assert collect_tuples(keyed.read()) == [("a", 1), ("a", 2), ("b", 3)]

    keyed.upsert(table(spark, KEY_VALUE_SCHEMA, [("b", 4)]))
    assert collect_tuples(keyed.read()) == [("a", 1), ("a", 2), ("b", 4)]


def test_compaction_merges_only_deltas_until_base_rewrite_threshold(spark, folder):
    keyed_table = replace(
        KeyedTable.at(folder, "pairs", KEY_VALUE_SCHEMA, "key"), max_deltas=1
    )
    expected = dict.fromkeys("abcdefghijklmnopqrstuvwxyz", 0)
    keyed_table.replace(table(spark, KEY_VALUE_SCHEMA, expected.items()))
    base_files = set(keyed_table.read().inputFiles())

    for value, (keys, superseded_count, keeps_base) in enumerate(
        [
            ("a", 0, True),
            ("ab", 2, True),
            ("b", 4, True),
            ("bcde", 7, False),
            ("a", 7, False),
        ],
        start=1,
    ):
        expected |= dict.fromkeys(keys, value)
        keyed_table.upsert(
            table(spark, KEY_VALUE_SCHEMA, [(key, value) for key in keys])
        )

        assert collect_tuples(keyed_table.read()) == list(expected.items())
        assert len(keyed_table.superseded_folders()) == superseded_count
        assert (base_files <= set(keyed_table.read().inputFiles())) == keeps_base


def make_mock_session(master, checkpoint_dir):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(
        conf={scratch.CHECKPOINT_DIR_SETTING: checkpoint_dir}, sparkContext=context
    )


def test_cluster_requires_explicit_checkpoint_dir():
    assert (
        scratch.get_checkpoint_dir(make_mock_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(
        scratch.get_checkpoint_dir(make_mock_session("local[4]", None))
    ).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_dir(make_mock_session(master, None))


def test_materialized_dataframe_reads_from_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert collect_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_context_deletes_only_dirs_created_inside_it(spark):
    before_dir = scratch.create_scratch_dir(spark, "before")
    with scratch.short_lived_scratch():
        scoped_dir = scratch.create_scratch_dir(spark, "within")
    after_dir = scratch.create_scratch_dir(spark, "after")
    assert [
        files.exists(spark, path) for path in (before_dir, scoped_dir, after_dir)
    ] == [True, False, True]


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("starloom.chosen", "mine")
    with default_settings(
        session, {"starloom.chosen": "default", "starloom.open": "default"}
    ):
        assert (
            session.conf.get("starloom.chosen"),
            session.conf.get("starloom.open"),
        ) == ("mine", "default")
    assert (
        session.conf.get("starloom.chosen"),
        session.conf.get("starloom.open", None),
    ) == ("mine", None)


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(1 / divisor), [0, 1, 2])
    assert sorted(results) == [0.5, 1]
