"""Fold assignment and bounded sampling of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import select_id_and_text


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id``, modulo ``num_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_per_label`` ids per label (0, 1).

    ``labels`` has ``doc_id`` and ``label``. Other label values are ignored, as are ids that are
    null, have conflicting labels or match no document. Ids are sampled by hash, so the result does
    not depend on partitioning or row order. An id shared by several documents yields several rows.
    """
    texts = select_id_and_text(documents)
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(
            F.min("label").cast("int").alias("label"), F.max("label").alias("greatest")
        )
        .filter(F.col("label") == F.col("greatest"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "label")
    )
    negative, positive = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (0, 1)
    )
    return texts.join(F.broadcast(negative.unionByName(positive)), "doc_id")
