"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter
from time import process_time
from timeit import repeat

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string

from starloom.llm import line_dedup
from starloom.llm.edit_distance import TextBatch, is_within_edit_distance
from starloom.llm.line_dedup import dedup_lines, repeated_lines
from starloom.llm.line_segments import EditBudget, compute_anchor_keys
from starloom.scratch import materialize
from starloom.session import default_settings
from tests.events import event_log
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    words,
)
from tests.support import collect_tuples


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def apply_random_edits(line, rng):
    for _ in range(rng.randrange(5)):
        pos = rng.randrange(len(line) + 1)
        line = line[:pos] + rng.choice(["", *"abé😀 "]) + line[pos + rng.randrange(2) :]
    return line


def reference_duplicate_lines(texts, max_edits, min_length):
    seen, duplicates = [], []
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            if words(line):
                eligible = (
                    prev for prev in seen if min(len(prev), len(line)) >= min_length
                )
                candidates = (
                    prev for prev in eligible if abs(len(prev) - len(line)) <= max_edits
                )
                if line in seen or any(
                    edit_distance(prev, line) <= max_edits for prev in candidates
                ):
                    duplicates.append((doc_id, line_no, line in seen))
                seen.append(line)
    return duplicates


@settings(max_examples=1_500, deadline=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_reference(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits, tile_lines", [(0, 256), (1, 3), (2, 2), (3, 256)])
def test_finds_all_near_duplicates_in_oversized_buckets(
    spark, monkeypatch, max_edits, tile_lines
):
    monkeypatch.setattr(line_dedup, "TILE_LINES", tile_lines)
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("abcde é", k=length)) for length in range(0, 30, 2)
    ] + ["a" * 14]
    texts = [
        "\n".join(apply_random_edits(line, rng) for line in rng.choices(originals, k=8))
        for _ in range(40)
    ]

    duplicates_df = repeated_lines(
        documents(spark, enumerate(texts)), max_edits, min_length=6
    )

    assert collect_tuples(
        duplicates_df, "doc_id", "line_no", "exact"
    ) == reference_duplicate_lines(texts, max_edits, 6)


def test_edit_budget_scales_with_line_length(spark):
    paragraph = generate_text("paragraph", 60).replace("\n", " ").split(" ")
    texts = [
        " ".join(paragraph),
        " ".join([*paragraph[:30], "REPLACEMENT", *paragraph[31:]]),
    ]
    expected = [(1,)]
    rng = random.Random(0)
    for length in (40, 59, 60, 79, 80, 162, 800, 5_000):
        for extra_edits in (0, 1):
            for replacement in ("", "😀"):
                line, num_edits = (
                    rng.choices("abcdefghé", k=length),
                    max(length // 20, 2) + extra_edits,
                )
                edit_positions = {length * i // num_edits for i in range(num_edits)}
                edited = [
                    replacement if pos in edit_positions else char
                    for pos, char in enumerate(line)
                ]
                texts += rng.sample(["".join(line), "".join(edited)], 2)
                expected += [] if extra_edits else [(len(texts) - 1,)]

    assert (
        collect_tuples(repeated_lines(documents(spark, enumerate(texts))), "doc_id")
        == expected
    )


@pytest.mark.parametrize(
    "budget", [EditBudget(2, 40), EditBudget(3, 10), EditBudget(1, 200)]
)
def test_lines_within_budget_share_an_indexed_key_of_the_longer_line(budget):
    rng = random.Random(1)
    for _ in range(1_000):
        alphabet = rng.choice(["a", "ab", "abcdefgh é😀"])
        line = edited = "".join(
            rng.choices(alphabet, k=budget.grows_at + int(1_000 ** rng.random()) - 1)
        )
        num_edits = int(budget.of(len(line)))
        edit_ops = rng.choices([("", 1), ("X", 1), ("X", 0)], k=2)
        for segment in sorted(
            rng.sample(range(num_edits + 1), num_edits), reverse=True
        ):
            pos, (inserted, num_deleted) = len(line) * (2 * segment + 1) // (
                2 * num_edits + 2
            ), rng.choice(edit_ops)
            edited = edited[:pos] + inserted + edited[pos + num_deleted :]

        line_indices, keys, is_indexed = compute_anchor_keys(
            pa.array(sorted([edited, line], key=len)), budget
        )

        assert set(keys[line_indices == 0]) & set(
            keys[(line_indices == 1) & is_indexed]
        )


def test_shuffled_rows_are_linear_in_templated_line_count(spark, tmp_path):
    num_lines = 20_000
    text_col = format_string("You are visitor number %05d of this page", "id")
    docs = spark.range(num_lines).select(
        col("id").alias("doc_id"), text_col.alias("text")
    )
    with event_log(spark, tmp_path) as log:
        assert repeated_lines(docs).count() == num_lines - 1
    assert log.rows_shuffled < 60 * num_lines


def test_removes_only_duplicate_lines_and_preserves_edge_case_rows(spark):
    long_line = LONG_TEXT.replace("\n", " ")
    texts = {
        1: f"Subscribe to our newsletter today\n\nshort\n{long_line}",
        2: f"\nSubscribe to our newsletters today!\nshorts\n\nshort\nX{long_line[1:-1]}X",
        3: "short",
        None: "short\nlast in line",
    }
    expected = texts | {2: "\nshorts\n", 3: "", None: "last in line"}

    result = dedup_lines(documents(spark, [*texts.items(), *EDGE_CASE_ROWS]))

    assert Counter(collect_tuples(result, "doc_id", "text")) == Counter(
        [*expected.items(), *(row[:2] for row in EDGE_CASE_ROWS)]
    )
    assert_extra_columns_preserved(result)


def test_deduplicates_document_with_many_lines(spark):
    lines = [generate_text(i, 6) for i in range(10_000)]
    text = "\n".join(f"{line}\n{line}!" for line in lines)
    assert collect_tuples(
        dedup_lines(documents(spark, [(1, text)])).filter("text <> ''"), "text"
    ) == [("\n".join(lines),)]


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_paragraphs_with_shared_phrases_are_not_shuffled_to_every_bucket(
    spark, tmp_path
):
    # The phrases are synthetic strings of random letters.
    rng = random.Random(2)
    phrases = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=40)) for _ in range(3_000)
    ]
    texts = [" ".join(rng.choices(phrases, k=25)) for _ in range(3_000)]
    docs = documents(spark, enumerate([*texts, f"X{texts[0][9:]}"]))
    with event_log(spark, tmp_path) as log:
        assert collect_tuples(repeated_lines(docs), "doc_id") == [(len(texts),)]
    assert log.bytes_shuffled < 14 * sum(map(len, texts))


@pytest.mark.parametrize("offers_per_tile", [2, 2_048])
def test_long_line_duplicates_match_brute_force(spark, monkeypatch, offers_per_tile):
    monkeypatch.setattr("starloom.llm.line_candidates.OFFERS_PER_TILE", offers_per_tile)
    monkeypatch.setattr(line_dedup, "TILE_LINES", 4)
    rng = random.Random(offers_per_tile)
    lines = [
        "".join(rng.choices("abcde é", k=length))
        for length in (58, 62, 100, 179, 400, 900)
    ] + ["ab" * 90]
    for line in rng.choices(lines, [1, 1, 1, 4, 1, 1, 1], k=200):
        for _ in range(len(line) // 45):
            line = apply_random_edits(line, rng)
        lines.append(line)
    rng.shuffle(lines)
    expected = [
        divmod(i, 3)
        for i, line in enumerate(lines)
        if any(
            is_within_edit_distance(prev, line, max(len(prev), len(line)) // 20)
            for prev in lines[:i]
        )
    ]
    texts = ["\n".join(lines[start : start + 3]) for start in range(0, len(lines), 3)]

    assert (
        collect_tuples(
            repeated_lines(documents(spark, enumerate(texts))), "doc_id", "line_no"
        )
        == expected
    )


def test_edit_distance_skips_common_suffix_like_common_prefix():
    line = "abcdefg" * 30_000

    def measure_cpu_time(other):
        return min(
            repeat(
                lambda: is_within_edit_distance(line, other, 2_000),
                timer=process_time,
                number=1,
                repeat=3,
            )
        )

    assert is_within_edit_distance(line, f"X{line[1:]}", 1)
    assert measure_cpu_time(f"X{line[1:]}") < 5 * measure_cpu_time(f"{line[:-1]}X")


def test_identical_rows_are_not_deduplicated_against_each_other(spark):
    line = generate_text("twice", 60).replace("\n", " ")
    docs = documents(spark, [(1, line), (1, line), (2, f"{line}!"), (2, f"{line}!")])
    assert collect_tuples(dedup_lines(docs), "doc_id", "text") == [
        (1, line),
        (1, line),
        (2, ""),
        (2, ""),
    ]


def test_shared_passage_does_not_cause_quadratic_shuffle(spark, tmp_path):
    # The passage and prefixes are synthetic strings of random letters. All lines have the same letter counts.
    rng = random.Random(3)
    passage, prefix = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=size))
        for size in (400, 60)
    )
    texts = ["".join(rng.sample(prefix, len(prefix))) + passage for _ in range(800)]
    docs = documents(spark, enumerate([*texts, *(f"X{text}" for text in texts[:5])]))
    with event_log(spark, tmp_path) as log:
        assert collect_tuples(repeated_lines(docs), "doc_id") == [
            (len(texts) + i,) for i in range(5)
        ]
    assert log.rows_shuffled < 100 * len(texts)


@pytest.mark.parametrize("tile_lines, offers_per_tile", [(3, 2_048), (16, 8)])
def test_packed_line_duplicates_match_brute_force(
    spark, monkeypatch, tile_lines, offers_per_tile
):
    monkeypatch.setattr("starloom.llm.line_candidates.OFFERS_PER_TILE", offers_per_tile)
    monkeypatch.setattr(line_dedup, "TILE_LINES", tile_lines)
    # The lines are synthetic strings of random letters. Each has an edited copy near the edit distance threshold.
    rng, alphabet, lines = random.Random(tile_lines), "abcdefghijklmnop é😀", []
    passage = "".join(rng.choices(alphabet, k=400))
    for shared_length, unique_length in [
        (400, 30),
        (400, 60),
        (150, 250),
        (50, 900),
        (70, 8),
    ] * 30:
        line = edited = passage[:shared_length] + "".join(
            rng.choices(alphabet, k=unique_length + rng.randrange(3))
        )
        for pos in sorted(
            rng.sample(range(len(line)), len(line) // 20 + rng.randrange(2)),
            reverse=True,
        ):
            edited = (
                edited[:pos]
                + rng.choice(["", "X", f"X{edited[pos]}"])
                + edited[pos + 1 :]
            )
        lines += [line, edited]
    rng.shuffle(lines)
    expected = [
        (i,)
        for i, line in enumerate(lines)
        if any(
            is_within_edit_distance(prev, line, max(len(prev), len(line)) // 20)
            for prev in lines[:i]
        )
    ]

    assert (
        collect_tuples(repeated_lines(documents(spark, enumerate(lines))), "doc_id")
        == expected
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.text("ab\0😀", max_size=12)] * 2, st.integers(0, 5)), min_size=4
    )
)
def test_batched_edit_distance_matches_reference(pairs):
    batch = TextBatch(
        pa.array(
            ["ab" * 50 * (limit % 2) + text for *pair, limit in pairs for text in pair]
        )
    )
    left_indices = 2 * np.arange(len(pairs))
    limits = np.array([limit for *_, limit in pairs])
    expected = [edit_distance(left, right) <= limit for left, right, limit in pairs]

    assert batch.within(left_indices, left_indices + 1, limits).tolist() == expected
    assert set(np.flatnonzero(expected)) <= set(
        batch.may_be_within(left_indices, left_indices + 1, limits)
    )


def test_full_text_is_shuffled_only_once(spark, tmp_path):
    # The lines are synthetic strings of random letters.
    rng = random.Random(4)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=1_000))
        for _ in range(2_000)
    ]
    docs = materialize(
        documents(spark, enumerate([*lines, lines[0], f"X{lines[1]}"])), "documents"
    )
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), event_log(spark, tmp_path) as log:
        assert collect_tuples(repeated_lines(docs), "doc_id", "exact") == [
            (len(lines), True),
            (len(lines) + 1, False),
        ]
    assert log.bytes_shuffled < 3 * sum(map(len, lines))
