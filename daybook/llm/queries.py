"""Queries that run each operator on a warehouse's corpus tables with production settings.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text).
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.decontamination import find_leaks, flag_contaminated
from daybook.llm.examples import in_fold
from daybook.llm.near_duplicates import SimilarityConfig, near_duplicates
from daybook.llm.neighbour_graph import build_graph
from daybook.llm.neighbour_search import nearest_neighbours
from daybook.llm.packing import pack
from daybook.llm.pii import find_personal_data
from daybook.llm.pii_candidates import STRICT_KINDS
from daybook.llm.quality import fit_quality
from daybook.llm.secret_scan import GENERIC_RULES, find_secrets
from daybook.llm.spans import format_spans
from daybook.llm.tokens import token_pieces
from daybook.llm.toxicity import fit_toxicity
from daybook.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    apply_listed_rules,
    classify_urls,
    mine_rules,
)
from daybook.sources.warehouse import Warehouse

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
SCORE_THRESHOLD = 0.7
URL_LIST = (
    ListedRule(BLOCK, "net"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return pack_documents(Warehouse(spark, data_dir).read("documents"), tokenizer_dir)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_LIST``, falling back to rules mined from its matches."""
    pages = Warehouse(spark, data_dir).read("pages")
    return classify_urls(
        pages, URL_LIST, mine_rules(apply_listed_rules(pages, URL_LIST))
    ).drop("url")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other vectors, by cosine similarity, for each id divisible by 50."""
    vectors = (
        Warehouse(spark, data_dir).read("embeddings").select("vec_id", "embedding")
    )
    queries = vectors.filter(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return nearest_neighbours(build_graph(vectors), queries, 5, exclude_self=True)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the generic rules."""
    findings = find_secrets(Warehouse(spark, data_dir).read("documents"))
    return _span_report(findings, [rule.kind for rule in GENERIC_RULES])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    return _held_out_scores(
        Warehouse(spark, data_dir), fit_toxicity, "toxic", in_fold(1, 3)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, and which item it covers most fully."""
    warehouse = Warehouse(spark, data_dir)
    documents = warehouse.read("documents")
    return flag_contaminated(
        documents, find_leaks(documents, benchmark_items(warehouse))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, based on 80% word-bigram overlap."""
    documents = Warehouse(spark, data_dir).read("documents")
    return near_duplicates(documents, SimilarityConfig(shingle_words=2))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels from training."""
    return _held_out_scores(
        Warehouse(spark, data_dir), fit_quality, "quality", in_fold(2, 4)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the strict kinds."""
    findings = find_personal_data(Warehouse(spark, data_dir).read("documents"))
    return _span_report(findings, STRICT_KINDS)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(documents, str(tokenizer_path), capacity=SEQUENCE_TOKENS)
    checksummed_df = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(checksummed_df, capacity=SEQUENCE_TOKENS)


def load_labels(warehouse: Warehouse, label_col: str) -> DataFrame:
    """Load one column of the ``labels`` table as (``doc_id``, ``label``) rows."""
    return warehouse.read("labels").select("doc_id", F.col(label_col).alias("label"))


def benchmark_items(warehouse: Warehouse) -> DataFrame:
    """Load benchmark texts as continuation tasks, with the last quarter of words as the answer."""
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    question_length = F.ceil(F.size(words) * 3 / 4).cast("int")
    return warehouse.read("benchmark").select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def _held_out_scores(
    warehouse: Warehouse, fit: Callable, label_col: str, held_out: Column
) -> DataFrame:
    documents = warehouse.read("documents")
    model = fit(documents, load_labels(warehouse, label_col).filter(~held_out))
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )


def _span_report(findings: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return findings.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
