"""Tests that each stage filters or redacts its targets and keeps clean documents. All texts are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES
from daybook.llm.batches import BATCH_BYTES, map_column
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_dataframe, collect_sorted_rows

BENCHMARK_TEXT = generate_text(500, 40)
CLEAN_DOCS = [(n, generate_text(n, 100 + n)) for n in range(40)]
LOW_QUALITY_DOCS = [
    (100 + n, "!! ".join(generate_text(100 + n, 80).split()).upper()) for n in range(12)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[1][1] + " with another ending"),
    (202, f"{generate_text(202, 80)} {BENCHMARK_TEXT}"),
    (203, f"{generate_text(203, 120)} password=madeupfortests"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1) for n, _ in CLEAN_DOCS[:25]] + [
        (n, 0) for n, _ in LOW_QUALITY_DOCS[:8]
    ]
    tables = {
        "documents": create_dataframe(
            spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS, DOCUMENT_SCHEMA
        ).withColumn("n_chars", F.length("text")),
        "labels": create_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_dataframe(
            spark, [(1, BENCHMARK_TEXT), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_affects_only_targeted_documents(spark, data_dir):
    docs_df, changed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        changed_ids[name] = sorted(
            row[0]
            for row in set(collect_sorted_rows(docs_df))
            - set(collect_sorted_rows(result_df))
        )
        docs_df = result_df
    assert changed_ids == {
        "quality": [n for n, _ in LOW_QUALITY_DOCS],
        "near_duplicates": [200, 201],
        "decontamination": [202],
        "secrets": [203],
    }
    redacted_text = f"{generate_text(203, 120)} [REDACTED]"
    assert collect_sorted_rows(docs_df.filter("doc_id = 203")) == [
        (203, redacted_text, len(redacted_text))
    ]


def test_full_pipeline_packs_retained_documents(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(packed_df, "doc_id") == [(n,) for n in [*range(40), 203]]


@pytest.mark.parametrize(
    "name, rows",
    {
        "quality": 4,
        "near_duplicates": 6,
        "decontamination": 7,
        "secrets": 7,
        "packing": 7,
    }.items(),
)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, rows):
    stage = dict(STAGES)[name]
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs_df, data_dir)
    assert len(result_df.collect()) == rows
    assert name == "packing" or result_df.columns == docs_df.columns
    assert stage(spark, documents(spark, []), data_dir).isEmpty()


def test_map_column_limits_batch_size(spark):
    def get_batch_bytes(texts):
        return pa.array([texts.nbytes] * len(texts))

    texts_df = spark.range(300, numPartitions=1).select(
        F.repeat(F.col("id").cast("string"), 40_000).alias("text")
    )
    batch_sizes = collect_sorted_rows(
        texts_df.select(map_column(F.col("text"), get_batch_bytes, "long"))
    )
    assert max(batch_sizes)[0] < 1.1 * BATCH_BYTES
