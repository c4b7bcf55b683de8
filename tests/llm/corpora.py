"""Synthetic text, DataFrame builders and pure-Python reference implementations for corpus tests."""

import re
import string
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket cell component_id count cut host hub ids kept key label length n_shingles "
    "n_words prefix rank score spans start task trains word"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka to mi ren su lo pa den vi ro an esh ku bel or ti".split()
_SHORT_WORDS = "a of to in it on as the and".split()


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER) if lower else text
    )


def make_unique_words(prefix: str, count: int) -> list[str]:
    """Generate unique words by appending an index to ``prefix``."""
    return [f"{prefix}{index}" for index in range(count)]


def prose(rng: Random, num_words: int) -> str:
    """Generate random sentences in a synthetic language."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_SHORT_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    sentences = []
    while num_words > 0:
        length = min(rng.randint(4, 14), num_words)
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize() + "."
        )
        num_words -= length
    return " ".join(sentences)


def junk(rng: Random, num_words: int) -> str:
    """Generate low-quality text by applying one of four corruptions at random."""
    clean_words = prose(rng, num_words).split()
    return rng.choice(
        [
            " | ".join(clean_words),
            " ".join(f"{word.upper()}!!" for word in clean_words),
            " ".join(f"{word}###" for word in clean_words),
            " ".join(clean_words[:1] * num_words),
        ]
    )


def insert_insults(rng: Random, text: str, insults: list[str]) -> str:
    words = text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words) + 1), rng.choice(insults))
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    rows = spark.createDataFrame(list(rows), schema)
    return rows.withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def embeddings(spark: SparkSession, rows: Iterable) -> DataFrame:
    return table(spark, rows, "vec_id long, embedding array<float>")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(
    actual_df: DataFrame, query: str, data_dir: str, table_name: str
) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        expected = conn.sql(query)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
