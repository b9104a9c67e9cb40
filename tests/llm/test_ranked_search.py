"""Ranked search against SQL over whole tables and against a plain scorer on small rows."""
import math
import re
from collections import Counter

import duckdb
import pytest

from conftest import data_folder
from fleetlake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, items, top=10):
    """Every document scored for every item."""
    bags = [(d, Counter(split(t))) for d, t in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n_docs, total = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for (doc, bag), n in zip(bags, sizes):
            m = 25 + (75 * n * n_docs) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m)) for t in split(text) if bag[t])
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_items_match_sql(spark, sf):
    folder = data_folder(sf)
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"create view {table} as select * from '{folder}/{table}.parquet'")
    want = con.execute(ranked_search.DOCUMENTS_FOR_ITEMS_SQL).fetchall()
    assert sorted(map(tuple, ranked_search.documents_for_items(spark, folder).collect())) == sorted(want)


def test_small_blocks_and_odd_rows(spark, monkeypatch):
    """Many blocks per task, so that later ones are skipped by the scores of earlier ones; nulls, ties, repeats."""
    words = ["the", "of", "Ähre", "été", "b2", "Z", "rare", "x_y", "🙂"]
    docs = [(i, " ".join(words[(i * k) % 7 % (1 + i % 9)] for k in range(1, 2 + i * 7 % 40))) for i in range(900)]
    docs += [(5000, None), (5001, ""), (5002, "... --"), (5003, "rare " * 50_000), (5004, "rare"), (5005, "rare"), (5005, "rare")]
    items = [(1, "the rare été of"), (2, "THE the the, b2"), (3, None), (4, ""), (5, "unseen"), (6, "x y Ähre 🙂 ähre"), (6, "Z")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        for passes in (2_000, 3):
            monkeypatch.setattr(ranked_search, "PASS_QUERIES", passes)
            got = ranked_search.search(
                spark.createDataFrame([(0, d, t) for d, t in docs], "score int, doc_id long, text string").coalesce(2),
                spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int"))
            assert sorted(map(tuple, got.collect())) == ranked(docs, items)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_documents_or_no_items(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []
