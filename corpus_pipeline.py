"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages but the last preserve the input
columns, regardless of their names, and empty input produces empty output. Results are persisted
to shared storage between stages, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.decontamination import drop_contaminated, find_leaks
from daybook.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from daybook.llm.quality import fit_quality
from daybook.llm.queries import (
    SCORE_THRESHOLD,
    benchmark_items,
    load_labels,
    pack_documents,
)
from daybook.llm.secret_scan import redact_secrets
from daybook.session import materialize, scratch_tables
from daybook.sources.warehouse import Warehouse


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality classifier or contain no words.

    Duplicate rows get the same prediction. Without labels, all documents with words are kept.
    """
    model = fit_quality(docs, load_labels(Warehouse(spark, sf_dir), "quality"))
    return docs.filter(model.score() >= SCORE_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Duplicate rows are reduced to one. Documents with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including duplicates. Null texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, benchmark_items(Warehouse(spark, sf_dir)))
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, including null texts."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences. A null text becomes a single end token."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the warehouse's ``documents`` table and return the packed chunks."""
    docs = Warehouse(spark, sf_dir).read("documents")
    with scratch_tables(spark, "pipeline") as checkpoint:
        for _, stage in STAGES:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(docs, "packed-corpus")
