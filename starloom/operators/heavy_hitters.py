"""Find a column's most frequent values using mergeable sketches instead of counting every value."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Per-partition sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 256


def heavy_hitters(
    rows: DataFrame, value_col: str, share: float, slack: float
) -> DataFrame:
    """Return frequent non-null values of ``value_col`` as ``id``, with ``estimated_rows`` and exact ``total_rows``.

    For any input order, every value with at least ``share`` of the rows is reported, and none below ``share - slack``.
    A Misra-Gries sketch with ``m`` counters has an error below ``3.5 / m`` of the rows, here below ``slack / 2``.
    """
    max_results = math.ceil(1 / (share - slack))
    num_counters = lit(max(math.ceil(7 / slack), max_results))
    partial_sketches = (
        rows.dropna(subset=[value_col])
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col(value_col), num_counters
            ).alias("sketch"),
        )
    )
    # Group by a constant: a global aggregate would try to combine zero sketches in an empty task, which fails.
    merged_sketch = partial_sketches.groupBy(lit(value_col)).agg(
        F.sum("rows").alias("total_rows"),
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    candidates = merged_sketch.select(
        inline(estimates).alias("id", "estimated_rows"), "total_rows"
    )
    return candidates.filter(
        col("estimated_rows") >= col("total_rows") * (share - slack / 2)
    )
