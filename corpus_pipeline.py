"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Outputs are materialized as Parquet to truncate lineage, so a
failure recomputes at most one stage. All stages except the last preserve the ``documents`` schema.

No stage truncates long texts, and empty input produces empty output. Extra columns, regardless of name, pass
through to the last stage, which ignores them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import length, row_number

from starloom.llm.documents import has_words, document_key
from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.mixing import mix_documents
from starloom.llm.packing import pack_documents
from starloom.llm.quality import filter_documents
from starloom.llm.queries import TRAINING_MIX
from starloom.llm.tokens import Vocabulary
from starloom.scratch import materialize
from starloom.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are short, repetitive or lose too much content.

    Null and empty texts are dropped, and null ids are kept. Duplicate rows get the same result, thresholds are
    inclusive, and a null source is treated as its own group.
    """
    return _update_char_counts(filter_documents(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are at least 95% similar to, or within edit distance 2 of, an earlier line.

    Documents left with no words are dropped, including null and empty texts. Null ids sort last, ties on id are
    broken by text hash, and duplicate rows get the same result.
    """
    return _update_char_counts(dedup_lines(docs).filter(has_words()))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Null and empty texts never match. Null ids sort last, ties on id are broken by text hash, and one copy of
    duplicate rows is kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, preserving its id, to reach the target source weights.

    Null and empty texts have zero weight, a null source is treated as its own group, and sources with no words
    are dropped. Duplicate rows are sampled independently, and ties on size are broken by hash.
    """
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the sampled documents into 4,096-token sequences and return the segments with their ids.

    Documents are ordered by copy number to avoid consecutive copies of a text in a sequence. Null and empty
    texts produce only the end-of-document token. Null ids sort last, and ties on id are broken by text hash.
    """
    copy_number = row_number().over(Window.partitionBy("document").orderBy("doc_id"))
    copies_df = docs.select("doc_id", "text", document_key()).withColumn(
        "copy", copy_number
    )
    return pack_documents(
        materialize(copies_df, "copies", "zstd"),
        Vocabulary.word_bpe(),
        order_by=("copy",),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
