"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' temporary and output columns, plus some that require quoting.
COLLIDING_COLUMNS = (
    "key",
    "_key0",
    "_FOUND0",
    "_copy0",
    "_verdict0",
    "_cell0",
    "_salt",
    "count",
    "node",
    "bucket",
    "block",
    "line",
    "start",
    "host",
    "spans",
    "secrets",
    "score",
    "kept",
    "licenses",
    "n_words",
    "target",
    "a.b",
    "c d",
)


def prose(seed: object, n_words: int) -> str:
    """Generate random text that shares no phrase with text generated from another seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at the given positions with distinct words containing `tag`."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"changed{tag}x{position}"
    return " ".join(words)


# Nulls in every column, empty and very long texts, duplicate rows, one id with two texts, and min/max bigint ids.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n\t", "a"),
    (None, prose("no id", 30), "a"),
    (None, None, None),
    *[(4, prose("repeated", 40), "a")] * 2,
    (5, prose("first", 25), "b"),
    (5, prose("second", 25), "b"),
    (6, prose("long", 60_000), "b"),
    (7, "z" * 200_000, "b"),
    (-(2**63), "Ação 👍🏽 ＷＩＤＥ\N{NO-BREAK SPACE}text\r\n\x00", "b"),
    (2**63 - 1, "!?", "b"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return make_df(spark, SCHEMA, rows)


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame using each text's index as its doc_id."""
    return documents(spark, enumerate(texts))


def add_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in `COLLIDING_COLUMNS`, with its own name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the colliding columns whose values are unchanged in every row."""
    rows = [row.asDict() for row in df.drop("text", "clean_text").collect()]
    assert len(set(df.columns)) == len(df.columns)
    return {
        name for name in COLLIDING_COLUMNS if all(row.get(name) == name for row in rows)
    }


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
