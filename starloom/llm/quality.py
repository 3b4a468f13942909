"""Quality filtering: remove boilerplate lines repeated across a host's documents and reject low-content documents.

Each text is read once to compute its statistics and a hash of each normalised line. Lines are shuffled only as
hashes and are aggregated before joining, so neither a large host nor a common line causes task skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    xxhash64,
)

from starloom.functions import ColumnOrName
from starloom.llm import arrays
from starloom.llm.documents import document_key, remove_lines, get_column_type
from starloom.llm.words import (
    split_words,
    hash_ngrams,
    ngram_start_positions,
    hash_words,
)
from starloom.operators.joins import lookup_join
from starloom.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``judge_documents``.

    A text fails the per-document checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. A line is boilerplate if it occurs in more than
    ``line_share`` of a host's documents; that threshold is clamped between ``line_floor`` and ``line_ceiling``
    documents. Lines of at least ``passage_words`` words are unlikely to repeat by chance, so they use the floor
    regardless of host size. A document is ``depleted`` if boilerplate removal leaves fewer than ``min_words_left``
    words, or less than ``min_percent_left`` of its original words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_share: float = 0.005
    line_floor: int = 5
    line_ceiling: int = 1000
    min_words_left: int = 20
    min_percent_left: int = 30
    passage_words: int = 10


def filter_documents(
    docs: DataFrame, host: ColumnOrName = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``judge_documents``, with boilerplate removed. All other columns are preserved."""
    passed_docs = judge_documents(docs, host, rules).filter("kept")
    removals = passed_docs.groupBy("document", "host").agg(
        first("boilerplate_lines").alias("line_numbers")
    )
    return remove_lines(docs, removals, "inner", host=_hash_host(host))


def judge_documents(
    docs: DataFrame, host: ColumnOrName = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row of ``docs`` against the quality rules and return its metrics and pass/fail flags.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line in
    the text), ``n_repeat_words``, ``boilerplate_lines`` (zero-based line numbers) and ``words_left`` after
    boilerplate removal. A row is ``kept`` unless ``failed_alone`` or ``depleted`` is true.

    Lines are compared after lowercasing and normalising runs of digits and whitespace. Identical texts, including
    duplicate rows, count as one document per host, so duplication alone does not cause rejection. A count equal
    to a threshold passes. Null and empty texts have no words and fail; long texts are not truncated. Null hosts
    form one group, and null ids are preserved. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(document_key(), _hash_host(host).alias("host"), "text")
    stats_fields = ", ".join(f"{name} long" for name in STATISTICS)
    line_type = "struct<line_no:int,line:long,words:long>"
    schema = f"document {get_column_type(texts, 'document')}, host long, {stats_fields}, lines array<{line_type}>"
    text_stats = materialize(
        texts.mapInArrow(_compute_text_statistics, schema), "measures"
    )
    text_stats = text_stats.withColumn("text_hash", col("document.text_hash"))

    joined = lookup_join(
        text_stats.drop("lines"),
        _find_boilerplate_lines(text_stats, rules),
        ["host", "text_hash"],
    )
    n_words = col("n_words")
    words_left = n_words - coalesce("boilerplate_words", lit(0))
    failed_base_checks = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_words_left = (words_left < n_words) & (
        (words_left < rules.min_words_left)
        | (100 * words_left < rules.min_percent_left * n_words)
    )
    return joined.select(
        "document",
        "host",
        "document.doc_id",
        *STATISTICS,
        coalesce("boilerplate_lines", array().cast("array<int>")).alias(
            "boilerplate_lines"
        ),
        words_left.alias("words_left"),
        failed_base_checks.alias("failed_alone"),
        too_few_words_left.alias("depleted"),
        (~failed_base_checks & ~too_few_words_left).alias("kept"),
    )


def _hash_host(host: ColumnOrName) -> Column:
    return xxhash64(host)


def _find_boilerplate_lines(text_stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers and word count for each (host, text) pair that has boilerplate."""
    texts = materialize(
        text_stats.groupBy("host", "text_hash").agg(first("lines").alias("lines")),
        "texts",
    )
    threshold = least(
        greatest(count("*") * rules.line_share, lit(rules.line_floor)),
        lit(rules.line_ceiling),
    )
    host_thresholds = texts.groupBy("host").agg(threshold.alias("limit"))
    passages = F.filter("lines", lambda line: line["words"] >= rules.passage_words)[
        "line"
    ]
    hashes_by_kind = create_map(
        lit(True),
        array_distinct(passages),
        lit(False),
        array_except("lines.line", passages),
    )
    lines_by_kind = texts.select(
        "host", explode(hashes_by_kind).alias("is_passage", "hashes")
    )
    distinct_lines = lines_by_kind.select(
        "host", "is_passage", explode("hashes").alias("line")
    )
    doc_frequencies = distinct_lines.groupBy("host", "line", "is_passage").count()
    candidates = doc_frequencies.filter(
        col("count") > min(rules.line_floor, rules.line_ceiling)
    )
    exceeds_threshold = col("is_passage") | (col("count") > col("limit"))
    boilerplate = (
        lookup_join(candidates, host_thresholds, "host")
        .filter(exceeds_threshold)
        .select("host", "line")
    )

    lines = texts.select("host", "text_hash", inline("lines"))
    matches_by_text = lookup_join(
        lines, materialize(boilerplate, "boilerplate"), ["host", "line"], "inner"
    ).groupBy("host", "text_hash")
    line_numbers = sort_array(collect_list("line_no"))
    return matches_by_text.agg(
        line_numbers.alias("boilerplate_lines"),
        F.sum("words").alias("boilerplate_words"),
    )


def _compute_text_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_bounded_batches(batches, "text"):
        line_lists = pc.split_pattern(batch["text"].fill_null(""), "\n")
        lines = line_lists.values
        text_line_offsets = arrays.numbers(line_lists.offsets)
        vocabulary, word_ids, line_word_offsets = split_words(lines)
        text_word_offsets = line_word_offsets[text_line_offsets]
        line_lengths = np.diff(line_word_offsets)
        has_words = line_lengths > 0

        vocab_bytes, word_byte_offsets = arrays.from_binary(vocabulary, np.uint8)
        symbol_counts = arrays.list_sums(
            np.isin(vocab_bytes, list(SYMBOLS)), word_byte_offsets
        )
        normalised_hashes = hash_words(
            pc.replace_substring_regex(pc.utf8_lower(vocabulary), "[0-9]+", "0")
        )
        line_columns = {
            "line_no": arrays.spans(0, np.diff(text_line_offsets)).astype(np.int32),
            "line": arrays.hash_lists(
                normalised_hashes[word_ids], line_word_offsets
            ).view(np.int64),
            "words": line_lengths,
        }
        nonblank_line_offsets = arrays.lengths_to_offsets(has_words)[text_line_offsets]
        yield pa.record_batch(
            {
                "document": batch["document"],
                "host": batch["host"],
                "n_words": np.diff(text_word_offsets),
                "word_chars": arrays.list_sums(
                    arrays.numbers(pc.utf8_length(vocabulary))[word_ids],
                    text_word_offsets,
                ),
                "n_symbols": arrays.list_sums(
                    symbol_counts[word_ids], text_word_offsets
                ),
                "n_dup_lines": _count_duplicate_lines(
                    lines.filter(has_words), nonblank_line_offsets
                ),
                "n_repeat_words": _count_repeated_words(
                    hash_words(vocabulary)[word_ids], text_word_offsets
                ),
                "lines": arrays.to_lists(
                    pa.record_batch(line_columns).filter(has_words).to_struct_array(),
                    nonblank_line_offsets,
                ),
            }
        )


def _count_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Count the lines in each text that duplicate an earlier line."""
    distinct_keys = np.unique(
        arrays.parent_indices(offsets) << 32
        | arrays.numbers(lines.dictionary_encode().indices)
    )
    return np.diff(offsets) - np.bincount(
        distinct_keys >> 32, minlength=len(offsets) - 1
    )


def _count_repeated_words(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    starts, ngram_offsets = ngram_start_positions(offsets, REPEAT_WINDOW)
    ngram_hashes = hash_ngrams(word_hashes, REPEAT_WINDOW)[
        starts
    ] + arrays.parent_indices(ngram_offsets).view(np.uint64)
    ngram_ids = arrays.numbers(pa.array(ngram_hashes).dictionary_encode().indices)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(word_hashes), bool)
    for step in range(REPEAT_WINDOW):
        is_covered[repeated_starts + step] = True
    return arrays.list_sums(is_covered, offsets)
