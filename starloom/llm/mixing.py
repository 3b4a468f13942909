"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within a source, the running total of expected copy counts gives each document an interval. All intervals are shifted
by one random offset, and a document is sampled once for each integer in its interval. Documents are sorted by size,
so a source misses its target by less than its largest document. The prefix sums are computed over sampled ranges,
which distributes a source of any size over many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from starloom.functions import deterministic_uniform
from starloom.llm.documents import word_count
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_dense_key, with_running_totals
from starloom.scratch import materialize

# Use decimals for expected copy counts so that their sums do not depend on partitioning.
COPY_COUNT_TYPE = "decimal(18,12)"


@dataclass(frozen=True)
class MixConfig:
    """Settings that determine how many words to sample from each source.

    ``weights`` maps sources to weights; unlisted sources get weight 0. If it is a sequence, weights are assigned
    round-robin to the sources in code point order, null last. The total budget, ``volume`` times the corpus word
    count, is allocated by weight. Each source is capped at ``max_repeats`` times its own word count, and the excess
    is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_repeats) < 0:
            raise ValueError(
                "a mix needs weights, and none of its figures may be negative"
            )


def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute how many copies to sample of each row of ``docs``, which must also have a ``source`` column.

    The result has ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``, and
    ``copies``. It depends on the seed but not on partitioning; ties on size are broken by a hash of id and text.

    Null and empty texts have size 0, and a source with no words has target 0 and no copies. Long texts are never
    split. A null source is treated like any other, null ids are preserved, and duplicate rows are sampled
    separately. Other columns are ignored. Empty input produces an empty result.
    """
    sizes = materialize(
        docs.select(*_size_columns(mix), col("doc_id").cast("long")), "sizes"
    )
    sampled = _assign_copy_counts(sizes, sizes, mix)
    return sampled.select(
        "doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Replicate each row of ``docs`` by its ``plan_mix`` copy count, preserving all columns regardless of name."""
    sizes = materialize(docs.select(*_size_columns(mix)), "sizes")
    sampled = _assign_copy_counts(
        docs.select(*_size_columns(mix), struct("*").alias("row")), sizes, mix
    )
    return sampled.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _size_columns(mix: MixConfig) -> list[Column]:
    """Build the sampling columns. ``origin`` wraps the source in a struct to make it a null-safe join key."""
    tiebreaker = xxhash64(lit(mix.seed), col("doc_id").cast("long"), "text")
    return [
        struct("source").alias("origin"),
        word_count().alias("size"),
        tiebreaker.alias("draw"),
    ]


def _assign_copy_counts(df: DataFrame, sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Add sampled copy counts to ``df``. ``sizes`` is a materialized copy of ``df`` without the large columns."""
    sources = _compute_source_targets(sizes, mix)
    df = lookup_join(df, sources, "origin")
    sizes = lookup_join(sizes, sources, "origin")
    with_totals = with_running_totals(
        df, ["source_no", "size", "draw"], {"through": col("expected")}, sizes
    )
    interval_end = (
        col("through")
        - col("earlier_sources")
        + deterministic_uniform("origin", mix.seed).cast(COPY_COUNT_TYPE)
    )
    return with_totals.withColumn(
        "copies",
        (floor(interval_end) - floor(interval_end - col("expected"))).cast("long"),
    )


def _compute_source_targets(sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Materialize each source's target, ``expected`` copies per document, and total expected copies of prior sources."""
    source_stats = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sort_keys = [isnull("origin.source"), "origin.source"]
    numbered_sources = with_dense_key(
        materialize(source_stats, "sources"), "source_no", sort_keys
    )
    sources = materialize(
        numbered_sources.withColumn("weight", _source_weight(mix.weights)), "weights"
    )

    max_words = (col("source_size") * mix.max_repeats).cast("double")
    target = least(
        max_words,
        col("weight") * _solve_words_per_weight(sources, max_words, mix.volume),
    )
    expected_copies = coalesce(try_divide(target, "source_size"), lit(0)).cast(
        COPY_COUNT_TYPE
    )
    sources = sources.withColumns({"target": target, "expected": expected_copies})
    source_copies = (col("expected") * col("documents").cast("decimal(15,0)")).cast(
        "decimal(26,12)"
    )
    with_totals = with_running_totals(
        sources, ["source_no"], {"through": source_copies}
    )
    preceding_copies = (col("through") - source_copies).cast("decimal(28,12)")
    return materialize(
        with_totals.withColumn("earlier_sources", preceding_copies).drop("through"),
        "targets",
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            ((col("source_no") - 1) % len(weights)).cast("int")
        ]
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = create_map(
        *(lit(item) for entry in named_weights.items() for item in entry)
    ).cast("map<string,double>")
    source = col("origin.source")
    configured_weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
        try_element_at(weight_map, source)
    )
    return coalesce(configured_weight, lit(0.0))


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, volume: float
) -> float:
    """Solve for words per unit weight by water-filling: redistribute the excess until no more sources hit their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        remaining_words = F.sum("source_size") * float(volume) - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_estimate = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
