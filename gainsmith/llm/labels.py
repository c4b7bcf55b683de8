"""Split documents into folds and sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.workspace import checkpoint


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. The row limit
    keeps the labels small enough to broadcast, which avoids shuffling the text.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(checkpoint(sampled_labels)), "doc_id"
    )
    return sample.select("text", "label")
