"""Run each corpus operator with production settings on a directory's ``documents``, ``embeddings`` or ``pages``."""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size

from starloom.functions import null_to_false
from starloom.llm import arrays
from starloom.llm.embedding_dedup import find_near_duplicate_vectors
from starloom.llm.html_text import extract_main_text
from starloom.llm.jaccard import jaccard_components
from starloom.llm.language_model import score_documents
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.mixing import MixConfig, plan_mix
from starloom.llm.packing import pack_documents
from starloom.llm.quality import STATISTICS, judge_documents
from starloom.llm.resharding import shard_documents
from starloom.llm.tokens import Vocabulary
from starloom.llm.training_order import write_training_shards
from starloom.sources.tables import resolve_output_folder, read_table

TRAINING_MIX = MixConfig(weights=(5, 2, 1))
SHARD_COUNT = 16
FOLDS, HELD_OUT_FOLD = 7, 2


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a corpus trigram model, holding out one of seven folds."""
    is_held_out = null_to_false(
        crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    )
    return score_documents(
        read_table(spark, source_dir, "documents"), ~is_held_out
    ).select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines that are at least 95% similar to, or within two edits of, an earlier line in the corpus."""
    n_chars = coalesce(length("text"), lit(0)).cast("long")
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", n_chars.alias("before")
    )
    removed_chars = col("before") - n_chars
    return dedup_lines(docs).select(
        "doc_id", "text", n_chars.alias("n_chars"), removed_chars.alias("removed_chars")
    )


def training_shards(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write the corpus under ``target`` as shuffled binary sequences of 2,048 token ids, and return their index."""
    docs = read_table(spark, source_dir, "documents")
    return write_training_shards(
        docs, Vocabulary.word_bpe(), resolve_output_folder(spark, target).root
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after per-source boilerplate removal."""
    return judge_documents(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *STATISTICS,
        col("failed_alone").alias("base_failed"),
        "kept",
        size("boilerplate_lines").cast("long").alias("n_boilerplate_lines"),
        "words_left",
    )


def balanced_shards(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write the corpus under ``target`` as 16 shards balanced by byte size, and return each document's location."""
    docs = read_table(spark, source_dir, "documents")
    return (
        shard_documents(docs, SHARD_COUNT, resolve_output_folder(spark, target).root)
        .read()
        .select(
            "row.doc_id",
            "size",
            crc32(coalesce("row.text", lit(""))).alias("text_crc32"),
            lit("bytes").alias("law"),
            "shard",
            "slot",
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.9, and select one to keep per cluster."""
    return find_near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to the training mix."""
    mix_plan = plan_mix(read_table(spark, source_dir, "documents"), TRAINING_MIX)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 4,096 tokens, and return the location of each document chunk."""
    vocabulary = Vocabulary.word_bpe()
    return with_checksums(
        pack_documents(read_table(spark, source_dir, "documents"), vocabulary),
        vocabulary,
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return jaccard_components(
        read_table(spark, source_dir, "documents"), shingle_words=3, threshold=0.9
    )


def with_checksums(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each packed chunk's ``ids`` with ``ids_crc32``, computed over 32-bit ids regardless of vocabulary."""
    columns = [
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_position",
    ]
    schema = ", ".join(
        f"{'ids_crc32' if name == 'ids' else name} long" for name in columns
    )
    return chunks.select(*columns).mapInArrow(
        partial(_compute_checksums, dtype=vocabulary.dtype), schema
    )


def _compute_checksums(
    batches: Iterator[pa.RecordBatch], dtype: str
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_bounded_batches(batches, "ids"):
        ids, offsets = arrays.from_binary(batch["ids"], dtype)
        ids_uint32 = ids.astype("<u4")
        checksums = pa.array(
            [
                zlib.crc32(ids_uint32[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )
        yield batch.set_column(
            batch.schema.get_field_index("ids"), "ids_crc32", checksums
        )
