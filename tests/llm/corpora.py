"""Helpers for building small test corpora from synthetic words."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "ba",
    "den",
    "ki",
    "lor",
    "mu",
    "nis",
    "po",
    "ra",
    "sel",
    "ti",
    "vo",
    "wen",
    "zu",
    "ég",
    "ña",
    "ach",
)

# Null, empty and whitespace-only texts, plus UTF-8 characters of one to four bytes.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c ",
    "x",
    "é",
    "日本語のテキスト。",
    "🙂 🙃",
    "a b c\x1fd",
    "\x00",
)


def words(
    seed: int, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    seed: int, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate a single line of random text in sentences of up to ten words."""
    tokens = words(seed, num_words, syllables)
    return " ".join(
        f"{' '.join(tokens[start : start + 10]).capitalize()}."
        for start in range(0, num_words, 10)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame with three partitions from (doc_id, text) pairs."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), 3), "doc_id long, text string"
    )


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus one whose name needs quoting, all set to the literal "mine"."""
    return df.withColumns({name: lit("mine") for name in (*column_names, "a.b c")})


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}
