"""Similarity join of documents on their word n-grams, without missing a link.

Each document is the set of its n-grams. Sets are sorted into size bands, so that
linked sets lie in the same band or in neighbouring ones, and a band fixes how
many elements linked sets can differ in. Elements are hashed into segments of the
band. With more segments than differences, two linked sets have a segment in
common (the pigeonhole principle), so each segment's hash is a key to find
partners by. A segment may also be indexed with every one of its elements left
out; it then finds partners that differ in one element, and counts as two.

Which way is cheaper depends on the sets: short segments are shared by chance,
and leaving out elements takes a key for each of them. Both have a cost, by which
each band chooses its way, and by which each set leaves out its worst keys as far
as the principle allows it. Documents that share a key are compared exactly.
"""
from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm.clusters import alike_groups
from fleetlake.llm.superminhash import mixed, shingles, word_hashes
from fleetlake.llm.tables import stored
from fleetlake.llm.words import WordMemo
from fleetlake.sources.tables import read_table

#: Cost, in keys, of comparing a set of one element with all that are half like it. Longer texts
#: have fewer such partners, so the cost of a set is this divided by its size.
PARTNERS = 6_000.0


class Band(NamedTuple):
    """Sets of at least ``start`` elements, their partners, and how they are indexed.

    Each of the ``segments`` has the ``value`` 1 (indexed as it is) or 2 (also
    with each element left out). All values together exceed the differences of
    linked sets by what the two sets may leave out.
    """
    start: int
    segments: int
    value: int
    partners: float


@lru_cache
def bands(percent: int) -> list[Band]:
    """The size bands for links of at least ``percent`` % Jaccard similarity."""
    out, start = [], 1
    while start < 2 ** 31:
        end = max(start + 1, int(start * max(1.25, (100 / percent) ** 2)) + 1)
        largest = end - 1
        needed = 2 * largest * (100 - percent) // (100 + percent) + 1
        plain, thorough = needed + needed // 4, (needed + 1) // 2

        ways = [Band(start, segments, value, PARTNERS / start) for segments, value in ((plain, 1), (thorough, 2))]
        out.append(min(ways, key=lambda b: b.segments * key_costs(np.array([largest / b.segments]), b)[:b.value].sum()))
        start = end
    return out


def key_costs(sizes: np.ndarray, band: Band) -> np.ndarray:
    """Cost of indexing segments of these sizes: as they are, and with each element left out (two rows)."""
    return np.stack([1 + band.partners * 2.0 ** -sizes, sizes + band.partners * sizes * 2.0 ** (1 - sizes)])


def values(sizes: np.ndarray, band: Band, spare: int) -> np.ndarray:
    """Value of each segment after ``spare`` has been taken from where it saves most."""
    if not spare:
        return np.full(len(sizes), band.value)
    saved = key_costs(sizes, band)[:band.value]
    if band.value == 2:  # the second key goes first, so it takes half of what both cost if that is more
        whole, near = saved
        saved = np.stack([np.maximum(near, (near + whole) / 2), np.minimum(whole, (near + whole) / 2)])
    taken = np.argsort(-saved, axis=None, kind="stable")[:spare] % len(sizes)
    return band.value - np.bincount(taken, minlength=len(sizes))


def keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set of hashes; two different sets with a link share one at least."""
    size = len(elements)
    if 100 * size < percent * (size + 1):  # too small to be linked with any other set
        return np.zeros(0, np.int64)
    out, hashes = [], mixed(elements)
    plan = bands(percent)
    own = next(k for k in range(len(plan) - 1, -1, -1) if plan[k].start <= size)
    for k in (own, own + 1):  # as the larger and as the smaller partner
        if k == len(plan) or 100 * size < percent * plan[k].start:
            continue
        segments, value = plan[k].segments, plan[k].value
        # Both partners of a link together leave out no more than the values exceed their differences.
        largest = plan[k + 1].start - 1 if k + 1 < len(plan) else size
        room = (segments * value - 1) * (100 + percent) - 2 * size * (100 - percent)
        safe = (segments * value - 1) * (100 + percent) >= 2 * largest * (100 - percent)
        segment = ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        spare = room // (2 * (100 + percent)) if safe else 0
        worth = values(np.bincount(segment, minlength=segments), plan[k], spare)
        # A segment's hash is the sum of its elements' hashes, so leaving one out is a subtraction.
        sums = mixed(np.arange(segments, dtype=np.uint64) + np.uint64(k << 32))
        np.add.at(sums, segment, hashes)
        out.append(mixed(sums[worth > 0]))
        if value == 2:
            left_out = worth[segment] == 2
            out.append(mixed(sums[segment[left_out]] - hashes[left_out]))
    return np.unique(np.concatenate(out)).view(np.int64)


def sketch(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``same`` (a 128-bit hash of the set), ``keys``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        memo = WordMemo(word_hashes, 800_000)
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.iloc[at:at + 500]
                sets = [shingles(t, width, memo) for t in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "n_shingles": [len(s) for s in sets],
                    "same": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "keys": [keys(s, percent) for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, same binary, keys array<long>")


def join_alike(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles`` and ``component_id``.

    Documents whose sets of ``width``-word n-grams have a Jaccard similarity of
    at least ``percent`` % are linked; ``component_id`` is the smallest
    ``doc_id`` reachable over links. Null texts and texts without words are
    linked with nothing, a text of fewer words is one n-gram. Ids are taken to
    be unique; other columns are ignored.
    """
    return alike_groups(docs, stored(sketch(docs, width, percent), "sketches"), width, percent)


def alike_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group it is linked with: four-word n-grams, similarity of 0.85 or more."""
    return join_alike(read_table(spark, folder, "documents"), width=4, percent=85)
