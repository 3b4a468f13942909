"""Test that pipeline stages apply in sequence and that the exact queries match their reference SQL."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from starloom.llm import queries, sql
from starloom.llm.__main__ import main
from starloom.llm.resharding import Shards
from starloom.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_table, collect_tuples


def test_each_stage_processes_previous_stage_output(spark, encode):
    clean_rows = [
        (i, f"{generate_text(i, 100)}\nAll rights reserved", "a") for i in range(8)
    ]
    dirty_rows = [
        (20, "too short", "a"),
        (21, f"{generate_text(0, 100)}!", "b"),
        (22, f"{generate_text(1, 100)} and a few words more", "b"),
        (23, f"{generate_text(23, 60)}\n{generate_text(2, 100)}", "b"),
        (24, f"{generate_text(4, 100)} {generate_text(24, 12)}", "b"),
    ]
    docs = documents(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS).withColumn(
        "n_chars", lit(0).cast("long")
    )
    expected_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == expected_dtypes
        assert docs.filter("n_chars <> length(text)").isEmpty()
        stage_outputs[name] = collect_tuples(docs, "doc_id", "text")
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")

    def get_doc_ids(stage_name):
        return [doc_id for doc_id, _ in stage_outputs[stage_name]]

    assert get_doc_ids("quality_rules") == [
        None,
        *range(8),
        21,
        22,
        23,
        24,
        9004,
        9004,
        9005,
        9005,
        9007,
    ]
    assert get_doc_ids("line_dedup") == [
        None,
        *range(8),
        23,
        24,
        9004,
        9004,
        9005,
        9005,
        9007,
    ]
    assert get_doc_ids("near_duplicates") == [
        None,
        *range(8),
        23,
        9004,
        9005,
        9005,
        9007,
    ]
    assert {(3, generate_text(3, 100)), (23, generate_text(23, 60))} < set(
        stage_outputs["near_duplicates"]
    )
    assert get_doc_ids("mix_sources").count(3) == 3
    token_counts_df = packed_df.groupBy("doc_position", "doc_id").agg(
        F.sum("length").alias("tokens")
    )
    expected = Counter(
        (doc_id, len(encode(text))) for doc_id, text in stage_outputs["mix_sources"]
    )
    assert Counter(collect_tuples(token_counts_df, "doc_id", "tokens")) == expected


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", ["quality_verdicts", "near_duplicate_groups"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(getattr(sql, name.upper())))
    assert_same_table(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_query_runs_from_cli(spark, sample_dir, folder):
    main(["balanced_shards", sample_dir, folder.root])

    sizes = [
        size
        for _, size in collect_tuples(
            folder.read("result").groupBy("shard").sum("size")
        )
    ]
    assert sizes == pytest.approx([sum(sizes) / 16] * 16, rel=0.02)
    assert (
        Shards.open(spark, f"{folder.root}/shards").read().count()
        == folder.read("result").count()
        == 1_000
    )
