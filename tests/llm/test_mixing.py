"""Test source mixing against hand-computed targets and the guarantees of systematic sampling."""

import re
from collections import Counter

import pytest

from starloom.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    words,
)
from tests.support import get_physical_plan, collect_tuples, create_isolated_session

SOURCES = ["a", "a", "a", "B", "b", None]
ROWS = [
    (i, generate_text(i, 1 + i * 7 % 90), SOURCES[i % 6]) for i in range(400)
] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "mix, targets",
    [
        (MixConfig((5, 2, 1)), {"Z": 30, "a": 540, "b": 430, "é": 0, None: 300}),
        (
            MixConfig({"b": 3, None: 1, "absent": 9}, volume=0.5),
            {"Z": 0, "a": 0, "b": 487.5, "é": 0, None: 162.5},
        ),
        (
            MixConfig((1,), volume=5, max_repeats=2),
            {"Z": 20, "a": 360, "b": 2020, "é": 0, None: 200},
        ),
    ],
    ids=["shared again twice", "by name", "more than there is"],
)
def test_computes_target_size_per_source(spark, mix, targets):
    sizes = {"Z": 10, "a": 180, "b": 1010, "é": 0, None: 100}
    plan = plan_mix(
        documents(spark, [(1, "w " * size, source) for source, size in sizes.items()]),
        mix,
    )
    assert dict(collect_tuples(plan, "source", "target")) == pytest.approx(targets)


def test_each_source_is_within_one_document_of_target(spark):
    plan = plan_mix(documents(spark, ROWS), MixConfig((5, 2, 1))).toArrow()

    assert Counter(collect_tuples(plan, "doc_id", "size")) == Counter(
        (row[0], len(words(row[1]))) for row in ROWS
    )
    for _, group in plan.to_pandas().groupby("source", dropna=False):
        (target,), sizes = set(group.target), group["size"]
        assert set(group.source_size) == {sizes.sum()}
        assert abs((group.copies * sizes).sum() - target) < sizes.max()
        assert (
            group.copies - target / sizes.sum()
        ).abs().max() < 1 and group.copies.max() <= 3
        assert abs(group.copies.sum() - len(group) * target / sizes.sum()) < 1


def test_mix_matches_plan_regardless_of_partitioning_and_uses_no_python_udfs(spark):
    mix = MixConfig((5, 2, 1))
    plan = collect_tuples(plan_mix(documents(spark, ROWS), mix), "doc_id", "copies")

    mixed_df = mix_documents(
        documents(
            create_isolated_session(spark, {"spark.sql.shuffle.partitions": "5"}),
            ROWS[::-1],
        ),
        mix,
    )

    assert collect_tuples(mixed_df, "doc_id") == [
        (doc_id,) for doc_id, copies in plan for _ in range(copies)
    ]
    assert_extra_columns_preserved(mixed_df)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))
    assert (
        collect_tuples(
            plan_mix(documents(spark, ROWS), MixConfig((5, 2, 1), seed=1)),
            "doc_id",
            "copies",
        )
        != plan
    )


def test_empty_input(spark):
    assert mix_documents(documents(spark, []), MixConfig((1,))).count() == 0
