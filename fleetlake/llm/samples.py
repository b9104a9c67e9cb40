"""Bounded samples of labelled documents to learn from."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def learnable(doc_id: str) -> Column:
    """Four fifths of the documents; the others are held out to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents that may be learnt from.

    The ids are chosen first, in the order of a hash, from the narrow label
    table; at most ``max_rows`` of them are broadcast to the documents.
    """
    chosen = (labels.where(learnable("doc_id") & F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
