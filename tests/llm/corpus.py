"""Helpers for building small synthetic corpora with edge cases that every operator must handle."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "nul\x00 no break \x1f 漢字 🙂 İ ß",
]

# Names that operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "start",
    "count",
    "spans",
    "cut",
    "size",
    "n_removed",
    "n_tokens",
    "a.b",
)

_SYLLABLES = "ka lo mi ne su tha ré vö ing er on an ti de sh qu".split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words, varied enough that no 5-gram repeats by chance."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate a single line of ``count`` synthetic words."""
    return " ".join(words(rng, count))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    parts = text.split(" ")
    for index in rng.sample(range(len(parts)), n_edits):
        parts[index] = f"x{rng.randrange(10**9)}"
    return " ".join(parts)


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_passed_through(
    result_df: DataFrame, rows: Sequence, *overwritten_columns: str
) -> None:
    """Assert that each conflicting column appears once and only ``overwritten_columns`` changed."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    for name in CONFLICTING_COLUMNS:
        assert all((row[name] == name) != (name in overwritten_columns) for row in rows)
