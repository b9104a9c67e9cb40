"""Groups of texts whose shingle sets are alike, from keys that alike texts share.

Texts with the same set collapse to their smallest id first, so a text with very
many copies is one row from there on. Texts that share a key are joined to the
smallest id of that key, never to each other; the connected groups of these
joins are the clusters that links can lie in. The texts of a cluster meet in one
task and are compared on their full sets.

A cluster too large for one task takes two steps. First each text is compared
with one of those that it was joined to, which leaves a large group of near
copies in one piece. Then what lies outside the cluster's largest group is
compared, in blocks, with all texts that it may be linked with. So the work grows
with a cluster's size and the number of its texts outside the largest group, and
no pair that may be linked is left out.
"""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.superminhash import shingles, word_hashes
from fleetlake.llm.tables import stored
from fleetlake.llm.words import WordMemo
from fleetlake.storage import checkpointed

#: Texts and shingles that one task compares with as many others.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_500, 4_000_000


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``a``, ``b`` edges.

    Alternates two steps that hang each node's neighbours on the smallest one,
    until every edge leads to a root; the rounds grow with the logarithm of the
    longest chain. Each round is checkpointed.
    """
    edges = checkpointed(edges.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(small.union(least).distinct())


def common_counts(sets: list[np.ndarray], split: int) -> np.ndarray:
    """Sizes of the intersections of the first ``split`` sets (rows) with the others (columns); of all if 0.

    They come from products of 0/1 matrices over the elements that occur in two sets or more.
    """
    n = len(sets)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    shared = count[column] > 1
    place = np.cumsum(count > 1) - 1
    row, column = row[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((split or n, n - split), np.float32)
    step = 4096
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, step):
        a, b = np.searchsorted(column, (start, start + step))
        used, here = np.unique(row[a:b], return_inverse=True)
        part = np.zeros((len(used), min(step, width - start)), np.float32)
        part[here, column[a:b] - start] = 1
        left = int(np.searchsorted(used, split)) if split else len(used)
        right = left if split else 0
        common[np.ix_(used[:left], used[right:] - split)] += part[:left] @ part[right:].T
    return common


def linked_groups(sets: list[np.ndarray], percent: int, split: int = 0) -> np.ndarray:
    """For each set, the first one it is connected with by links of at least ``percent`` % Jaccard.

    With ``split``, only links between the sets before and after that position count.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    common = common_counts(sets, split)
    union = size[:split or n, None] + size[None, split:] - common
    linked = 100 * common.astype(np.float64) >= percent * union.astype(np.float64)
    root = np.full(n, -1)
    for first in range(n):
        if root[first] >= 0:
            continue
        root[first], reached = first, np.array([first])
        while len(reached):
            near = np.zeros(n, bool)
            before, after = reached[reached < (split or n)], reached[reached >= split] - split
            near[split:] |= linked[before].any(axis=0)
            near[:split or n] |= linked[:, after].any(axis=1)
            reached = np.flatnonzero(near & (root < 0))
            root[reached] = first
    return root


def _links(docs: DataFrame, meetings: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` among the texts that meet.

    ``meetings`` has ``doc_id``, ``side`` and the keys of a meeting. Texts of
    side 0 are compared with those of side 1, or with each other if there are no others.
    """
    keys = [c for c in meetings.columns if c not in ("doc_id", "side")]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["side", "doc_id"])
        memo = WordMemo(word_hashes)
        sets = [shingles(t, width, memo) for t in rows["text"]]
        split = int((rows["side"] == 0).sum())
        root = linked_groups(sets, percent, split if split < len(rows) else 0)
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[root]})

    return (docs.select("doc_id", "text").join(meetings, "doc_id").groupBy(*keys)
            .applyInPandas(compare, "a long, b long"))


def _blocks() -> Column:
    """How many blocks a group of texts (with ``n_shingles``) has to be dealt into."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def _numbers(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _outside_largest(members: DataFrame, links: DataFrame) -> DataFrame:
    """The ``members`` that aren't in their cluster's largest group of linked texts."""
    groups = connected(links).select(F.col("node").alias("doc_id"), F.col("root").alias("part_of"))
    grouped = members.join(groups, "doc_id", "left").withColumn("part_of", F.coalesce("part_of", "doc_id"))
    largest = (grouped.groupBy("root", "part_of").count().groupBy("root")
               .agg(F.max(F.struct("count", "part_of"))["part_of"].alias("largest")))
    return stored(grouped.join(largest, "root").where("part_of <> largest").select(*members.columns), "outside")


def _links_of_large(docs: DataFrame, members: DataFrame, joins: DataFrame, sketches: DataFrame, width: int,
                    percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the texts of clusters too large for one task.

    ``members`` are their texts (``doc_id``, ``root``, ``n_shingles``), ``joins``
    the texts ``a`` with the first text ``b`` of each key.
    """
    # One more first text for each text outside the largest group, as long as that takes half of them in.
    outside, before, links, tried = members, None, None, members.select("doc_id", F.lit(None).cast("long").alias("last"))
    while before is None or 0 < 2 * outside.count() <= before:
        before = outside.count()
        tried = stored(joins.withColumnRenamed("a", "doc_id").join(outside, "doc_id").join(tried, "doc_id")
                       .where("last is null or b > last").groupBy("doc_id", "n_shingles").agg(F.min("b").alias("last")), "tried")
        parts = tried.groupBy("last").agg(_blocks().alias("parts"))  # a first text meets its others in parts
        others = tried.join(parts, "last").select("doc_id", F.lit(1).alias("side"), "last", _block("parts").alias("part"))
        firsts = parts.select(F.col("last").alias("doc_id"), F.lit(0).alias("side"), "last", _numbers("parts").alias("part"))
        found = stored(_links(docs, others.union(firsts), width, percent).where("a <> b"), "links-to-first")
        links = found if links is None else links.union(found)
        outside, tried = _outside_largest(members, links), tried.drop("n_shingles")

    # What is outside then meets all of its cluster that it may be linked with, block by block.
    blocks = outside.groupBy("root").agg(_blocks().alias("blocks"))
    outside = stored(outside.join(blocks, "root").select("doc_id", "root", "blocks", _block("blocks").alias("block")), "blocks")
    few = members.join(blocks.where("blocks = 1"), "root").select("doc_id", "root", F.lit(0).alias("block"), "n_shingles")
    many = members.join(blocks.where("blocks > 1"), "root").select("doc_id", "root", "n_shingles")
    keys = sketches.select("doc_id", "keys").join(many, "doc_id").select("doc_id", "root", "n_shingles", F.explode("keys").alias("key"))
    asked = (sketches.select("doc_id", "keys").join(outside.where("blocks > 1"), "doc_id")
             .select("root", "block", F.explode("keys").alias("key")).distinct())
    partners = stored(few.union(keys.join(asked, ["key", "root"]).select("doc_id", "root", "block", "n_shingles").distinct()),
                      "partners")
    parts = partners.groupBy("root", "block").agg(_blocks().alias("parts"))
    partners = partners.join(parts, ["root", "block"]).select(
        "doc_id", F.lit(1).alias("side"), "root", "block", _block("parts").alias("part"))
    outside = outside.join(parts, ["root", "block"]).select(
        "doc_id", F.lit(0).alias("side"), "root", "block", _numbers("parts").alias("part"))
    return links.union(_links(docs, outside.union(partners), width, percent))


def alike_groups(docs: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``sketches``.

    Texts of ``docs`` are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` %; ``component_id`` is the
    smallest id reachable over links. ``sketches`` has ``doc_id``,
    ``n_shingles``, ``same`` (a hash of the set) and ``keys``, of which linked
    texts share one at least. Texts without shingles are linked with nothing.
    """
    copies = (sketches.where("n_shingles > 0").groupBy("same")
              .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"))
    copies = stored(sketches.select("doc_id", "same").join(copies.drop("n"), "same").select("doc_id", "first_id"),
                    "copies")
    repeats = copies.where("doc_id <> first_id").select("doc_id")
    keys = (sketches.where("n_shingles > 0").join(repeats, "doc_id", "left_anti")
            .select("doc_id", F.explode("keys").alias("key")))
    firsts = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    joins = stored(keys.join(firsts, "key").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct(), "joins")
    clusters = connected(joins).join(sketches.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = clusters.groupBy("root").agg(_blocks().alias("blocks"))
    members = stored(clusters.join(blocks, "root").select(F.col("node").alias("doc_id"), "root", "blocks", "n_shingles"),
                     "clusters")

    small = members.where("blocks = 1").select("doc_id", F.lit(0).alias("side"), "root")
    groups = stored(_links(docs, small, width, percent), "groups").select(
        F.col("a").alias("first_id"), F.col("b").alias("component_id"))
    large = members.where("blocks > 1").select("doc_id", "root", "n_shingles")
    if not large.isEmpty():
        groups = groups.union(connected(_links_of_large(docs, large, joins, sketches, width, percent)))
    return (sketches.select("doc_id", "n_shingles").join(copies, "doc_id", "left")
            .withColumn("first_id", F.coalesce("first_id", "doc_id")).join(groups, "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id")))
