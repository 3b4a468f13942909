"""Cleansing for the two sources that lack a reliable primary key: geolocation and reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, xxhash64

from starloom.functions import casts, reviews
from starloom.operators.aggregates import union_tables
from starloom.operators.dedup import first_per_key, latest_per_key, repeat_rows
from starloom.operators.joins import lookup_join

GEO_ZIP = "geolocation_zip_code_prefix"


def cast_zips_to_string(df: DataFrame) -> DataFrame:
    """Cast every zip code column to string, without padding and preserving nulls."""
    return df.withColumns(
        {name: col(name).cast("string") for name in get_zip_columns(df)}
    )


def get_zip_columns(df: DataFrame) -> list[str]:
    """Return the names of the zip code prefix columns."""
    return [name for name in df.columns if "zip_code" in name]


def clean_geolocation(points: DataFrame) -> DataFrame:
    """Deduplicate to one unmodified row per non-null zip code.

    Rows with the fewest nulls are preferred, with ties broken by row hash. This is deterministic and, unlike
    taking the minimum coordinates, is not biased towards outliers at the edge of a zip code area.
    """
    null_count = sum(col(name).isNull().cast("int") for name in points.columns)
    return first_per_key(
        points.dropna(subset=[GEO_ZIP]),
        [GEO_ZIP],
        [null_count, xxhash64(*points.columns)],
    )


def deduplicate_reviews(raw: DataFrame) -> DataFrame:
    """Return the latest raw row for each untruncated review ID.

    Answer timestamps are compared as strings, so a malformed value can rank as the latest.
    """
    return latest_per_key(
        raw.dropna(subset=["review_id"]), ["review_id"], [reviews.ANSWERED_AT]
    )


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Truncate IDs and cast scores and timestamps, setting unparseable values to null."""
    truncated_ids = {
        name: reviews.truncate_id(name) for name in ("review_id", "order_id")
    }
    return raw.withColumns(truncated_ids | reviews.typed_columns())


def cast_reviews_strict(raw: DataFrame) -> DataFrame:
    """Cast review scores and timestamps, failing the job when an unparseable value is evaluated."""
    return raw.withColumns(
        {
            name: casts.fail_on_cast_error(name, cast_expr)
            for name, cast_expr in reviews.typed_columns().items()
        }
    )


def clean_reviews_typed(raw: DataFrame) -> DataFrame:
    """Cast raw reviews and drop embedded header rows and partial records, identified by an unparseable score."""
    return typed_reviews(raw).dropna(subset=["review_score"])


def clean_reviews_latest(raw: DataFrame) -> DataFrame:
    """Return the latest typed record per review, dropping reviews whose latest record has no parseable score."""
    return clean_reviews_typed(deduplicate_reviews(raw))


def rejected_reviews(raw: DataFrame) -> DataFrame:
    """Return every raw row that ``clean_reviews_latest`` drops, unmodified, with a rejection ``reason``.

    Most IDs have a single valid row. A first pass over IDs and scores finds the rest, and only their rows are ranked.
    Exact duplicates are collapsed into one row with a count and expanded again for output.
    """
    has_invalid_score = casts.parse_integer("review_score").isNull()
    flagged_ids = (
        raw.dropna(subset=["review_id"])
        .groupBy("review_id")
        .agg(((count("*") > 1) | bool_or(has_invalid_score)).alias("is_doubtful"))
        .filter("is_doubtful")
    )
    row_counts = lookup_join(
        raw.groupBy(*raw.columns).count(), flagged_ids, "review_id", "left_semi"
    )
    latest = deduplicate_reviews(row_counts)
    adjusted_counts = row_counts.unionByName(latest.withColumn("count", lit(-1)))
    superseded = adjusted_counts.groupBy(*raw.columns).agg(
        F.sum("count").alias("count")
    )
    rejected_by_reason = {
        "null_id": raw.filter(col("review_id").isNull()),
        "superseded": repeat_rows(superseded, col("count"), "copy"),
        "bad_score": latest.filter(has_invalid_score),
    }
    return union_tables(
        df.select(*raw.columns, lit(reason).alias("reason"))
        for reason, df in rejected_by_reason.items()
    )


CLEANERS_BY_LAYOUT = {"geo": clean_geolocation, "reviews": clean_reviews_latest}


def cleanse(layout: str, df: DataFrame) -> DataFrame:
    """Apply the cleaner registered for ``layout``. Most sources have none and are returned unchanged."""
    return CLEANERS_BY_LAYOUT[layout](df) if layout in CLEANERS_BY_LAYOUT else df
