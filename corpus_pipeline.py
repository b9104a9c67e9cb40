"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a frame that is written as
Parquet and read again as the next stage's ``docs``. All but the last return
the columns of ``documents``.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import exact_dedup, near_dedup, packing, personal_data, quality
from fleetlake.llm.samples import labelled_sample
from fleetlake.llm.tables import stored, without
from fleetlake.sources.tables import read_table

#: Scores below this are rejected; most clean documents score near 1.
MIN_QUALITY = 0.3
MAX_LABELLED = 3000


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.train(labelled_sample(docs, read_table(spark, folder, "labels"), "quality", MAX_LABELLED))
    return quality.score_quality(docs, model).where(F.col("quality_score") >= MIN_QUALITY).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside."""
    return without(docs, exact_dedup.mark_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without(docs, near_dedup.mark_near_duplicates(docs).where("not kept"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return (personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
