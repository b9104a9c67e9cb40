"""Ranked lexical search of a set of queries over all documents.

Every task searches the documents of its own partition, block by block, and
hands on its best ones per query; the best of these are the result. A block's
postings are lists per term. For a query, short lists are added up into
accumulators first, term at a time. What they hold then counts as one more list
with a known bound. That list and the long ones are read document at a time:
lists whose bounds together can't lift a document among the best don't propose
documents, and of the proposed ones only those that can still get there are
looked up in the next list.

Scores are whole numbers and bounds are sums of true maxima, so nothing that
belongs in the result is skipped. Queries are read in groups of a bounded size.
"""
from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored
from fleetlake.sources.tables import read_table

#: How many queries, and bytes of them, are searched for in one pass over the documents.
PASS_QUERIES, PASS_BYTES = 2_000, 8_000_000
#: Lists with fewer entries than this share of a block's documents are short.
SHORT = 1 / 32
#: Saturation and the weight of a document's length (in percent) in its score.
SATURATION, LENGTH_PERCENT = 8, 75

#: Bytes of terms: A-Z as a-z, digits, and all of non-ASCII characters; the others separate terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Terms of a whole text in order: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms of the text), and the known ``terms`` with their counts ``tfs``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found, counts, sizes = [], [], []
            for text in rows["text"]:
                words = terms(text)
                ids = np.fromiter((i for i in map(vocabulary.get, words) if i is not None), np.int32)
                own, n = np.unique(ids, return_counts=True)
                found.append(own)
                counts.append(n.astype(np.int32))
                sizes.append(len(words))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n": sizes, "terms": found, "tfs": counts})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n long, terms array<int>, tfs array<int>")


def weight(n_docs: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``n_docs`` documents have."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


class Block:
    """Postings of some documents by term: ascending rows and what the term adds to each row's score."""

    def __init__(self, rows: pd.DataFrame, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = rows["doc_id"].to_numpy(np.int64)
        sizes = rows["terms"].map(len).to_numpy(np.int64)
        term = np.concatenate([*rows["terms"], np.zeros(0, np.int32)]).astype(np.int64)
        tf = np.concatenate([*rows["tfs"], np.zeros(0, np.int32)]).astype(np.int64)
        length = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * rows["n"].to_numpy(np.int64) * n_docs) // max(n_terms, 1)
        row = np.repeat(np.arange(len(rows)), sizes)
        value = weights[term] * (1_000_000_000 * tf // (1000 * tf + SATURATION * length[row]))
        order = np.argsort(term, kind="stable")
        self.rows, self.values = row[order], value[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
        filled = np.flatnonzero(np.diff(self.starts))
        self.highest = np.zeros(len(weights), np.int64)
        if len(filled):
            self.highest[filled] = np.maximum.reduceat(self.values, self.starts[filled])

    def best(self, query: Counter, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all documents that score at least ``floor``, and some others."""
        lists = []  # (bound, rows, values) of each iterator
        size = len(self.ids)
        summed = np.zeros(size, np.int64)
        for term, repeats in query.items():
            start, end = self.starts[term], self.starts[term + 1]
            if end - start >= size * SHORT:
                lists.append((int(self.highest[term]) * repeats, self.rows[start:end], self.values[start:end] * repeats))
            elif end > start:
                summed[self.rows[start:end]] += self.values[start:end] * repeats
        touched = np.flatnonzero(summed)
        if len(touched):
            lists.append((int(summed.max()), touched, summed[touched]))
        lists.sort(key=lambda entry: -entry[0])
        # What all lists from the k-th on can add.
        rest = [*np.cumsum([entry[0] for entry in lists][::-1])[::-1].tolist(), 0]
        proposing = next(k for k, bound in enumerate(rest) if bound < max(floor, 1))
        if not proposing:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        score = np.zeros(size, np.int64)
        for _, rows, values in lists[:proposing]:
            score[rows] += values
        at = np.flatnonzero(score)
        score = score[at]
        for k in range(proposing, len(lists)):
            able = score + rest[k] >= floor
            at, score = at[able], score[able]
            if not len(at):
                break
            _, rows, values = lists[k]
            place = np.searchsorted(rows, at).clip(max=len(rows) - 1)
            score = score + np.where(rows[place] == at, values[place], 0)
        return score, self.ids[at]


def _search(documents: DataFrame, queries: list[Counter], weights: np.ndarray, n_docs: int, n_terms: int,
            top: int) -> DataFrame:
    """``query`` (its number), ``doc_id`` and ``score`` of each partition's best documents."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for rows in batches:
            if not len(rows):
                continue
            block = Block(rows, weights, n_docs, n_terms)
            for q, query in enumerate(queries):
                score, ids = best[q]
                new, new_ids = block.best(query, int(score[-1]) if len(score) == top else 0)
                if len(new):
                    score, ids = np.concatenate((score, new)), np.concatenate((ids, new_ids))
                    order = np.lexsort((ids, -score))[:top]
                    best[q] = score[order], ids[order]
        for q, (score, ids) in enumerate(best):
            if len(ids):
                yield pd.DataFrame({"query": q, "doc_id": ids, "score": score})

    return documents.mapInPandas(run, "query int, doc_id long, score long")


def _search_pass(docs: DataFrame, items: list, top: int) -> DataFrame:
    """Ranks the documents for ``items``, (item_id, text) rows of one pass."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    queries = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(text)) for _, text in items]
    found = stored(postings(docs, vocabulary), "postings")
    n_docs, n_terms = found.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the queries at most.
    holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    weights = np.array([weight(n_docs, holding.get(t, 0)) for t in range(len(vocabulary))], np.int64)
    names = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(items)], "query int, item_id long")
    best = _search(found, queries, weights, n_docs, n_terms, top).where("score > 0")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(names, "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each row of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored. Documents that share no weighted term with an
    item aren't listed, so an item with null or empty text has no rows. Equal
    scores rank by ``doc_id``. Rows that repeat an item are ranked each, and so
    are rows that repeat a document.
    """
    items = items.select("item_id", "text")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, math.ceil(count / PASS_QUERIES), math.ceil(size / PASS_BYTES))
    group = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    return reduce(DataFrame.unionByName, [
        _search_pass(docs, [tuple(r) for r in items.where(group == k).collect()], top) for k in range(passes)])


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


DOCUMENTS_FOR_ITEMS_SQL = r"""
with words as (
  select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
  from documents),
asked as (
  select item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
  from benchmark),
lengths as (select doc_id, count(*) as n from words group by doc_id),
totals as (select count(*) as docs, sum(n)::bigint as terms from lengths),
tfs as (select doc_id, term, count(*) as tf from words group by all),
weights as (select term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::bigint as w from tfs, totals group by term, docs),
scores as (
  select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms))))::bigint as score
  from asked join tfs using (term) join weights using (term) join lengths using (doc_id), totals
  group by item_id, doc_id)
select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
from scores where score > 0
qualify rank <= 10
"""
