"""Text normalization and tokenization."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from starloom.functions import ColumnOrName
from starloom.session import register_module_by_value


def _strip_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )


def _strip_accents_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_strip_accents, na_action="ignore")


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize Unicode, strip accents, lowercase, and remove extra spaces.

    Spark has no Unicode decomposition, so this uses a pandas UDF. Apply it to distinct values only.
    """
    register_module_by_value(__name__)
    unaccented = pandas_udf(_strip_accents_batch, "string")(text)
    return trim(regexp_replace(lower(unaccented), " +", " "))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words and emoji, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)
