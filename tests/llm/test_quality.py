"""Test the quality rules against a pure-Python reference and hand-written cases."""

import re
from collections import Counter

from starloom.llm.quality import (
    STATISTICS,
    QualityRules,
    filter_documents,
    judge_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    words,
)
from tests.support import collect_tuples


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_document_statistics_match_reference(spark):
    texts = [
        generate_text(i, 5 * i, vocabulary=2 + i).replace(". ", "\n") for i in range(30)
    ]
    texts += [
        "a a a a",
        "a\n a\na\n\n \na\r",
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}",
    ]
    texts += [generate_text(3, 49), generate_text(3, 50)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    quality_df = judge_documents(documents(spark, rows))

    expected = [(row[0], *reference_statistics(row[1])) for row in rows]
    assert Counter(
        collect_tuples(quality_df, "doc_id", *STATISTICS, "failed_alone")
    ) == Counter(expected)


def test_strips_lines_over_host_threshold_and_drops_mostly_boilerplate_documents(spark):
    terms = generate_text("terms", 60)

    def make_page(page_no):
        return f"{generate_text(page_no, 60)}\n\n{'Page' if page_no % 2 else ' PAGE '} {page_no} of 999"

    over_threshold = [(i, make_page(i), None) for i in range(6)]
    at_threshold = [(i, make_page(i), "small") for i in range(10, 15)]
    duplicates = [(i, make_page(20), "copied") for i in range(20, 29)]
    low_content = [
        (i, f"{terms}\n{generate_text(i, i - 10)}", "thin") for i in range(32, 38)
    ]

    result = filter_documents(
        documents(
            spark,
            [
                *over_threshold,
                *at_threshold,
                *duplicates,
                *low_content,
                *EDGE_CASE_ROWS,
            ],
        )
    )

    stripped = [(i, f"{generate_text(i, 60)}\n", None) for i in range(6)]
    sufficient_content = [(i, generate_text(i, i - 10), "thin") for i in (36, 37)]
    valid_edge_cases = [row for row in EDGE_CASE_ROWS if len(words(row[1])) >= 50]
    expected = (
        stripped + at_threshold + duplicates + sufficient_content + valid_edge_cases
    )
    assert Counter(collect_tuples(result, "doc_id", "text", "source")) == Counter(
        expected
    )
    assert_extra_columns_preserved(result)


def test_line_threshold_scales_with_host_size_up_to_ceiling(spark):
    def make_host(name, size, num_with_menu):
        return [
            (
                size,
                f"{generate_text((name, i), 3)}\n{'menu' * (i < num_with_menu)}",
                name,
            )
            for i in range(size)
        ]

    rules = QualityRules(line_share=0.5, line_floor=1, line_ceiling=6)
    quality_df = judge_documents(
        documents(
            spark, make_host("a", 8, 5) + make_host("b", 10, 5) + make_host("c", 30, 7)
        ),
        rules=rules,
    )
    assert set(
        collect_tuples(quality_df.filter("size(boilerplate_lines) > 0"), "doc_id")
    ) == {(8,), (30,)}


def test_passage_threshold_is_independent_of_host_size(spark):
    def make_host(size):
        passages = (
            [generate_text("over the limit", 60)] * 6
            + [generate_text("at the limit", 60)] * 5
            + [""] * (size - 11)
        )
        return [
            (size + i, f"{passage}\n{generate_text(i, 3)}", str(size))
            for i, passage in enumerate(passages)
        ]

    quality_df = judge_documents(documents(spark, make_host(100) + make_host(2_000)))
    assert collect_tuples(quality_df.filter("depleted"), "doc_id") == [
        (size + i,) for size in (100, 2_000) for i in range(6)
    ]


def test_empty_input(spark):
    assert filter_documents(documents(spark, [])).count() == 0
