"""Exact duplicates of whole texts, white space aside.

Fingerprints of all texts are counted in quotient filters: the high bits of a
fingerprint name its slot, and only the low bits, sorted, are stored there with
their counts. Each partition builds the filters of its own texts; filters of
the same slot merge without loss, as sorted lists do. Fingerprints counted once
settle their documents. The texts of the others are compared byte by byte.

A filter holds one entry per distinct fingerprint, so a text with very many
copies is one entry per partition before anything is shuffled.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored
from fleetlake.sources.tables import read_table

REMAINDER_BITS = 48
FILTERS = "slot long, remainders array<long>, counts array<long>"


def without_blanks(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]", "")


def packed_filters(fingerprints: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """Quotient filters by slot: sorted remainders, equal ones counted together."""
    distinct, place = np.unique(fingerprints, return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(np.int64)
    slots = distinct >> REMAINDER_BITS
    starts = np.flatnonzero(np.append(True, slots[1:] != slots[:-1])) if len(slots) else np.zeros(0, np.int64)
    low = distinct & ((1 << REMAINDER_BITS) - 1)
    return pd.DataFrame({"slot": slots[starts], "remainders": np.split(low, starts[1:]) if len(starts) else [],
                         "counts": np.split(totals, starts[1:]) if len(starts) else []})


def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Filters of a partition's ``fingerprint`` values, one set per million values."""
    held: list[np.ndarray] = []
    for rows in batches:
        held.append(rows["fingerprint"].to_numpy(np.int64))
        if sum(map(len, held)) >= 1_000_000:
            values = np.concatenate(held)
            yield packed_filters(values, np.ones(len(values)))
            held = []
    if held:
        values = np.concatenate(held)
        yield packed_filters(values, np.ones(len(values)))


def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One filter per slot from rows sorted by slot; only the slot in hand is held back."""
    held = None
    for rows in batches:
        if not len(rows):
            continue
        rows = rows if held is None else pd.concat([held, rows])
        last = rows["slot"] == rows["slot"].iloc[-1]
        held = merged(rows[last])
        if not last.all():
            yield merged(rows[~last])
    if held is not None:
        yield held


def merged(rows: pd.DataFrame) -> pd.DataFrame:
    """The filters of ``rows`` with those of the same slot made one."""
    slot = np.repeat(rows["slot"].to_numpy(np.int64), rows["remainders"].map(len))
    return packed_filters((slot << REMAINDER_BITS) | np.concatenate(rows["remainders"].to_list()),
                          np.concatenate(rows["counts"].to_list()))


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint`` values that occur more than once, with their ``copies``."""
    filters = fingerprints.select("fingerprint").mapInPandas(build, FILTERS)
    filters = filters.repartition("slot").sortWithinPartitions("slot").mapInPandas(merge, FILTERS)
    return (filters.select("slot", F.explode(F.arrays_zip("remainders", "counts")).alias("e")).where("e.counts > 1")
            .select(F.shiftleft("slot", REMAINDER_BITS).bitwiseOR(F.col("e.remainders")).alias("fingerprint"),
                    F.col("e.counts").alias("copies")))


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are the same after deleting ASCII white space; null
    counts as empty. Of equal texts, that with the most code points stays, then
    that with the smallest ``doc_id``. Other columns are ignored; ids are taken
    to be unique, and of rows that repeat one, all are kept or none.
    """
    bare = without_blanks(F.col("text"))
    digests = stored(docs.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n"), F.sha2(bare, 256).alias("text_sha256"),
        F.xxhash64(bare).alias("fingerprint")), "text-digests")
    repeated = stored(repeated_fingerprints(digests).select("fingerprint"), "repeated-fingerprints")
    copies = (docs.select("text", bare.alias("bare"), F.xxhash64(bare).alias("fingerprint"))
              .join(repeated, "fingerprint", "left_semi"))
    # Groups by the bytes themselves; each partition first reduces its own copies.
    verified = (copies.groupBy("bare").agg(F.count("*").alias("group_size"))
                .where("group_size > 1").select(F.sha2("bare", 256).alias("text_sha256"), "group_size"))
    best = (digests.join(repeated, "fingerprint", "left_semi").groupBy("text_sha256")
            .agg(F.min(F.struct(-F.col("n"), F.col("doc_id"))).alias("best"))
            .join(verified, "text_sha256").select("text_sha256", "best.doc_id", "group_size")
            .withColumnRenamed("doc_id", "keep_id"))
    out = digests.join(best, "text_sha256", "left")
    keep = F.coalesce("keep_id", "doc_id")
    return out.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                      (F.col("doc_id") == keep).alias("kept"), "text_sha256")


def duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return mark_duplicates(read_table(spark, folder, "documents"))


DUPLICATES_OF_DOCUMENTS_SQL = r"""
with bare as (
  select doc_id, coalesce(length(text), 0) as n, regexp_replace(coalesce(text, ''), '[ \t-\r]', '', 'g') as bare
  from documents)
select doc_id, first(doc_id) over w as keep_id, count(*) over (partition by bare) as group_size,
  doc_id = first(doc_id) over w as kept, sha256(bare) as text_sha256
from bare window w as (partition by bare order by n desc, doc_id)
"""
