"""Near duplicates: SuperMinHash candidates, exact verification, connected groups.

Each text gets the set of its word shingles, a SuperMinHash signature and band
hashes. Texts that share a band may be linked; their full sets decide.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.clusters import alike_groups
from fleetlake.llm.superminhash import bands, shingles, signatures, word_hashes
from fleetlake.llm.tables import stored
from fleetlake.llm.words import WordMemo
from fleetlake.sources.tables import read_table

SLOTS = 256


def band_rows(percent: int) -> int:
    """Numbers in a band: the most with which at most 1 in 10,000 links at the threshold shares no band."""
    similarity = percent / 100
    return max([1, *(r for r in range(1, 33) if (1 - similarity ** r) ** (SLOTS // r) <= 1e-4)])


def sketch(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``same`` (a 128-bit hash of the set), ``keys`` (of its bands)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        memo, band = WordMemo(word_hashes, 800_000), band_rows(percent)
        for rows in batches:
            for at in range(0, len(rows), 200):
                part = rows.iloc[at:at + 200]
                sets = [shingles(t, width, memo) for t in part["text"]]
                full = np.array([len(s) > 0 for s in sets])
                keys = iter(bands(signatures([s for s in sets if len(s)], SLOTS), band))
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "n_shingles": [len(s) for s in sets],
                    "same": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "keys": [next(keys) if f else None for f in full]})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, same binary, keys array<long>")


def mark_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``component_id``, ``kept``.

    Texts whose sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` % are linked; ``component_id`` is the smallest ``doc_id``
    reachable over links, and that document is kept. Null texts and texts
    without words are linked with nothing. Ids are taken to be unique; other
    columns are ignored.
    """
    groups = alike_groups(docs, stored(sketch(docs, width, percent), "sketches"), width, percent)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its group of near copies: three-word shingles, similarity of 0.85 or more."""
    return mark_near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)
