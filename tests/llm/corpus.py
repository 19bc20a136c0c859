"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key block spans score label length offset weight group node rank count piece value a.b"
).split()

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (904, "word"),
    (904, "word"),
    (None, "a text without an id"),
    (-905, "Ünï 🙂 日本語 \x00 \ufeff end"),
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random text from a large vocabulary with a few frequent stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vo wi zu da fe go hu ji".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, label int")


def read_sample_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without using Spark."""
    arrow_table = pq.read_table(data_dir / f"{table_name}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def format_spans(spans: Iterable[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
