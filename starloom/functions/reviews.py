"""Business rules for review columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring

from starloom.functions import ColumnOrName, casts, dates, null_to_false

CREATED_AT = "review_creation_date"
ANSWERED_AT = "review_answer_timestamp"
TITLE = "review_comment_title"
MESSAGE = "review_comment_message"

ID_LENGTH = 32
LOWEST_SCORE, HIGHEST_SCORE = 1, 5
MAX_NEGATIVE_SCORE = 2


def truncate_id(identifier: ColumnOrName, length: int = ID_LENGTH) -> Column:
    """Truncate an identifier to remove trailing characters left by malformed lines."""
    return substring(identifier, 1, length)


def typed_columns() -> dict[str, Column]:
    """Return casts for the raw review score and timestamp columns; invalid values become null."""
    return {
        "review_score": casts.parse_integer("review_score"),
        CREATED_AT: casts.parse_timestamp(CREATED_AT),
        ANSWERED_AT: casts.parse_timestamp(ANSWERED_AT),
    }


def has_valid_score() -> Column:
    """Return whether the review score is within the allowed range."""
    return col("review_score").between(LOWEST_SCORE, HIGHEST_SCORE)


def is_negative() -> Column:
    """Return whether the score is at most ``MAX_NEGATIVE_SCORE``; false if null."""
    return null_to_false(col("review_score") <= MAX_NEGATIVE_SCORE)


def has_comment() -> Column:
    """Return whether the message is non-null, even if empty. A title alone does not count."""
    return col(MESSAGE).isNotNull()


def review_date_keys() -> dict[str, Column]:
    """Return the date keys for the review fact table, using the answer timestamp as the review date."""
    return {
        "review_date_key": dates.date_key(ANSWERED_AT),
        "creation_date_key": dates.date_key(CREATED_AT),
    }
