"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "document row size shard slot lines line_numbers copies host block order ids position path _range _route"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, word_count: int, vocabulary: int = 5_000) -> str:
    """Generate one line of random words, about 10% of which end with a period."""
    rng = random.Random(str(seed))
    word_rngs = (random.Random(rng.randrange(vocabulary)) for _ in range(word_count))
    word_letters = (
        word_rng.choices(string.ascii_lowercase, k=5) for word_rng in word_rngs
    )
    return " ".join(
        "".join(letters) + "." * (rng.random() < 0.1) for letters in word_letters
    )


LONG_TEXT = "\n".join(generate_text(("long", line), 400) for line in range(50))

# (doc_id, text, source) rows covering nulls, blanks, a duplicate row, a duplicate ID, special characters and long text.
EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", "a"),
    (9003, " \t\n\r\n", None),
    (None, generate_text("no id", 70), "a"),
    (None, None, None),
    (9004, generate_text("repeated", 70), "b"),
    (9004, generate_text("repeated", 70), "b"),
    (9005, generate_text("one text", 60), None),
    (9005, generate_text("another", 60), "b"),
    (
        -9006,
        "Ünḯcode É 😀\x00 a\x0bb\x0cc\x1fd <|endoftext|> 漢字。 It's #1 & 12%\r\n\r\nA a",
        "é",
    ),
    (9007, LONG_TEXT, "b"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    docs = table(spark, "doc_id long, text string, source string", rows).repartition(3)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS.split()})


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that ``result`` has the columns created by ``documents`` and that the extra columns are unchanged."""
    assert result.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS.split()]
    assert {
        tuple(row) for row in result.select(*CONFLICTING_COLUMNS.split()).collect()
    } == {tuple(CONFLICTING_COLUMNS.split())}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(LOWER_CASE))


def reference_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component, using brute-force pairwise comparison."""
    components = [{row} for row in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
